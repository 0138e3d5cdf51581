"""Web addresses judged by given rules and by rules mined from labelled addresses.

FP-growth finds the combinations of address tokens that go with blocked pages.
Rules with enough support and confidence are kept, without those that only add
tokens to a shorter one, and found again through an index on one token each.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.llm.store import stored
from dimvault.llm.toxic_pages import label_addresses, learn_toxicity

#: (verdict, host, path)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Share of the labelled addresses that a combination occurs in, and how many of those are blocked.
SUPPORT, CONFIDENCE = 0.01, 0.95
#: Blocked addresses that a combination needs at least; fewer could have met by chance.
LEAST_BLOCKED = 10

BLOCKED = "=blocked"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``, empty where ``url`` is null or has no ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(coalesce(url, ''), instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, _UPPER, _LOWER), "path": path})


def rule_column(rules: list[tuple[str, str, str]], value: int | None = None) -> Column:
    """The longest rule that fits ``host`` and ``path``, or its verdict (``value`` 0); null where none fits."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda host, path: F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(path)
    return F.coalesce(
        *(F.when(fits(host, path), verdict if value == 0 else host + path) for verdict, host, path in longest_first),
        F.lit(None).cast("string"),
    )


def _tokens() -> Column:
    """Words of the host, and of the path with a slash before them; numbers are no words."""
    of_host = F.filter(F.split("host", r"[.\-_]"), lambda t: t.rlike("[a-z]"))
    of_path = F.transform(F.filter(F.split(F.lower("path"), r"[/.\-_]"), lambda t: t.rlike(r"^\D+$")), lambda t: F.concat(F.lit("/"), t))
    return F.array_sort(F.array_distinct(F.concat(of_host, of_path)))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(tokens, rarest): token combinations that mean a blocked page, from rows (tokens, blocked)."""
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    support = min(1.0, max(support, LEAST_BLOCKED / max(labelled.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = stored(model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(F.array_sort("antecedent").alias("tokens")))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    # A rule is left out if it holds with one token less; the shorter one covers it.
    shorter = rules.select("tokens", F.explode("tokens").alias("token")).select("tokens", F.array_remove("tokens", F.col("token")).alias("part"))
    covered = shorter.join(rules.select(F.col("tokens").alias("part")), "part", "left_semi").select("tokens")
    return (
        rules.join(covered, "tokens", "left_anti").select("tokens", F.explode("tokens").alias("token")).join(single, "token")
        .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))
    )


def judge_urls(
    pages: DataFrame, labelled: DataFrame | None = None, rules: list[tuple[str, str, str]] = RULES,
    support: float = SUPPORT, confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (block or allow) to every row.

    The longest given rule that fits decides. Where none fits, token
    combinations that hardly occur outside the blocked ones of the ``labelled``
    addresses (url, blocked) block a page, and whatever is left is allowed.
    Without labelled addresses only the given rules block. ``url`` may be null or
    repeat; columns with the name of an added one are replaced, all others stay.
    """
    pages = with_address(pages).withColumns({"rule": rule_column(rules), "verdict": rule_column(rules, 0)})
    if labelled is not None:
        labelled = stored(with_address(labelled.where("blocked is not null")).select(_tokens().alias("tokens"), "blocked"))
    if labelled is None or labelled.isEmpty():
        return pages.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    pages = pages.withColumn("_tokens", _tokens())
    mined = mine_rules(labelled, support, confidence).select(F.col("tokens").alias("needed"), F.col("rarest").alias("token"))
    blocked = (
        pages.where("verdict is null").select(F.col("_tokens").alias("tokens")).distinct()
        .select("tokens", F.explode("tokens").alias("token")).join(mined, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0).select(F.col("tokens").alias("_tokens"), F.lit("block").alias("_mined")).distinct()
    )
    return pages.join(blocked, "_tokens", "left").withColumn("verdict", F.coalesce("verdict", "_mined", F.lit("allow"))).drop("_tokens", "_mined")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict.

    Rules are mined from the addresses of all pages. A page counts as blocked
    there if its text is toxic, by a model of the labelled documents.
    """
    pages, docs, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("pages", "documents", "labels"))
    model = learn_toxicity(docs, labels)
    judged = judge_urls(pages.select("page_id", "url"), label_addresses(pages, model) if model else None)
    return judged.select("page_id", "host", "path", "rule", "verdict")
