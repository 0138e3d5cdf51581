"""Quality rules over whole texts: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words that running prose of each language can hardly do without.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "it", "that", "for", "was", "with", "on", "this", "be", "are"],
    "de": ["der", "die", "und", "das", "in", "zu", "den", "ist", "nicht", "mit", "von", "ein", "eine", "auf", "im"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "que", "est", "en", "du", "dans", "pour", "pas"],
    "es": ["el", "la", "los", "de", "que", "y", "en", "un", "una", "es", "se", "con", "por", "del", "las"],
}

#: (rule, numerator, denominator, least, most): a text fails where the ratio
#: lies outside the bounds. A ratio over nothing counts as 0.
RULES = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols", "n_symbols", "n_words", 0.0, 0.25),
    ("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for each row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    return _let(
        F.btrim(text, F.lit(SPACES)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")),
    )


def _repeat_words(words: Column, n_words: Column) -> Column:
    """Words inside windows of three that occur at least twice.

    Each window becomes one number: its hash, with the window's position in
    the lowest bits. In sorted order equal windows are neighbours, so one pass
    finds them without comparing all pairs.
    """
    bits = F.length(F.bin(n_words))

    def windows(width: Column) -> Column:
        packed = lambda i: F.call_function(
            "shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), width
        ).bitwiseOR(i.cast("long"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), n_words - 3), packed))

    def starts(sorted_windows: Column, width: Column) -> Column:
        window = lambda x: F.call_function("shiftrightunsigned", x, width)
        near = lambda k: F.coalesce(window(F.get(sorted_windows, k)), F.lit(-1).cast("long"))
        again = F.filter(sorted_windows, lambda x, k: (window(x) == near(k - 1)) | (window(x) == near(k + 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
        return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask)))

    covered = lambda at: F.aggregate(
        F.transform(at, lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, k + 1) - x, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    counted = _let(bits, lambda width: _let(windows(width), lambda found: _let(starts(found, width), covered)))
    return F.when(n_words < 3, F.lit(0).cast("long")).otherwise(counted)


def _counts(text: Column) -> Column:
    stop_words = {form for words in STOP_WORDS.values() for word in words for form in (word, word.capitalize(), word.upper())}
    solid_lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    of_words = _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        _let(F.size(words), lambda n: _repeat_words(words, n)).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(sorted(stop_words)))).alias("n_stop_words"),
    ))
    of_lines = _let(solid_lines, lambda lines: F.struct(
        F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")
    ))
    return F.struct(
        of_words.alias("of_words"), of_lines.alias("of_lines"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
    )


def judge_quality(docs: DataFrame, rules: list[tuple[str, str, str, float, float]] = RULES) -> DataFrame:
    """Add counts, each rule's verdict and ``kept`` to every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows. ``failed_rules`` lists the rules of the table
    that a text breaks; ``kept`` is true where nothing failed. A null text
    counts as empty and fails. Columns of ``docs`` with the name of an added
    column are replaced; all others stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A generated column is computed once for each row; a projected one would be copied into every rule and filter.
    counted = docs.select("*", F.explode(F.array(_counts(text))).alias("_counts"))
    c = {name: F.col(f"_counts.{name}") for name in ("word_chars", "n_symbols")}
    c |= {name: F.col(f"_counts.of_words.{name}") for name in ("n_words", "n_repeat_words", "n_stop_words")}
    c |= {name: F.col(f"_counts.of_lines.{name}") for name in ("n_lines", "n_dup_lines")}

    def broken(rule: tuple[str, str, str, float, float]) -> Column:
        name, part, whole, least, most = rule
        ratio = F.coalesce(F.try_divide(c[part], c[whole]), F.lit(0.0))
        return F.when((ratio < least) | (ratio > most), F.lit(name))

    failed = F.array_compact(F.array(F.lit(None).cast("string"), *(broken(rule) for rule in rules)))
    base_failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
    added = {name: c[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    added |= {"base_failed": base_failed, "failed_rules": failed, "kept": ~base_failed & (F.size(failed) == 0)}
    return counted.withColumns(added).drop("_counts")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
