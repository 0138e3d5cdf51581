"""The pipeline's stages on rows whose ids are null or repeat. All texts and credentials are made up for the tests."""

from __future__ import annotations

import tempfile
from collections import Counter

import corpus_pipeline

from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, n_chars long"


def rows_of(spark, texts):
    return spark.createDataFrame([(doc_id, text, len(text)) for doc_id, text in texts], SCHEMA)


def english(seed):
    """Made-up running text with the little words that the quality rules look for."""
    words = prose(seed, 60).split()
    return " ".join(f"the {a} of {b} and {c}" for a, b, c in zip(words[::3], words[1::3], words[2::3]))


def test_near_duplicates_with_null_and_repeated_ids(spark):
    one, two, three = (prose(seed, 60) for seed in (11, 12, 13))
    docs = rows_of(spark, [(None, one), (None, two), (5, three), (5, three), (4, three)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(None, one), (None, two), (4, three)])


def test_secrets_with_null_and_repeated_ids(spark):
    docs = rows_of(spark, [(None, "password = hunter2hunter2"), (7, "password = hunter2hunter2"), (7, "password = hunter2hunter2"), (7, "plain")])
    got = Counter((r["doc_id"], r["text"], r["n_chars"]) for r in corpus_pipeline.replace_secrets(spark, docs, "").collect())
    assert got == Counter({(None, "[secret]", 8): 1, (7, "[secret]", 8): 2, (7, "plain", 5): 1})


def test_stages_return_columns_of_any_name_unchanged(spark):
    names = ["row_key", "given_id", "secrets", "kept", "n_words", "row", "_counts", "component_id"]
    texts = [english(21), english(22), english(22), "api_key = abcdefgh12345678 " + english(23), None, ""]
    rows = [(i, text, -1 if text is None else len(text), *range(-5, 3)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {', '.join(f'{n} int' for n in names)}")
    items = tempfile.mkdtemp(prefix="stages-", dir="/tmp")
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{items}/benchmark.parquet")
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    for stage, left in zip(stages[:4], ({0, 1, 2, 3}, {0, 1, 3, 4, 5}, set(range(6)), set(range(6)))):
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, items)
            assert out.columns == docs.columns
            got = out.collect()
            assert {r["doc_id"] for r in got} == (left if given is docs else set()) and all(r[3:] == rows[0][3:] for r in got)
    changed = {r["doc_id"]: r["text"] for r in stages[3](spark, docs, items).collect()}
    assert changed[3] == "[secret] " + texts[3].split(" ", 3)[3] and all(changed[i] == texts[i] for i in (0, 1, 2, 4, 5))
