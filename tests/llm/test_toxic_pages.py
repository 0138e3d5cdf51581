"""Toxic pages as labels for addresses. All texts, words and addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

from dimvault.llm import toxic_pages, url_filter

WORDS = [a + b for a in ("lor", "mip", "sut", "dol", "ker") for b in ("an", "em", "is", "ot", "ul", "ay")]
RUDE = ["blarg", "snorf", "grunk", "yuckle"]


def text(rng: random.Random, toxic: bool) -> str:
    words = [rng.choice(WORDS) for _ in range(60)] + (rng.sample(RUDE, 3) if toxic else [])
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    docs = [(k, text(rng, k % 4 == 0)) for k in range(240)] + [(None, "blarg"), (900, None), (901, "unlabelled")]
    labels = [(k, int(k % 4 == 0)) for k in range(240)] + [(0, 0), (None, 1), (900, 0), (901, None)]
    return toxic_pages.learn_toxicity(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_held_out_pages_are_labelled_by_their_visible_text(spark, model):
    rng = random.Random(6)
    pages = [(f"u{k}", f"<html><script>blarg snorf grunk</script><p class='yuckle'>{text(rng, k % 3 == 0)}</p></html>") for k in range(90)]
    labelled = toxic_pages.label_addresses(spark.createDataFrame([*pages, ("none", None), (None, "")], "url string, html string"), model)
    found = {r["url"]: r["blocked"] for r in labelled.collect()}
    assert not found.pop("none") and not found.pop(None)
    right = sum(blocked == (int(url[1:]) % 3 == 0) for url, blocked in found.items())
    assert len(found) == 90 and right >= 88


def test_nothing_is_learnt_from_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = "doc_id long, toxic int"
    assert toxic_pages.learn_toxicity(docs, spark.createDataFrame([(1, 0), (2, 0)], labels)) is None
    assert toxic_pages.learn_toxicity(docs, spark.createDataFrame([], labels)) is None


def test_addresses_of_toxic_pages_block_their_neighbours(spark, model, tmp_path):
    rng = random.Random(7)
    rows = [(k, f"http://{'rage' if k % 2 else 'calm'}.site{k}.test/a", text(rng, k % 2 == 1)) for k in range(60)]
    rows += [(98, "http://rage.other.test/", None), (99, "http://calm.other.test/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, toxic_pages.label_addresses(pages, model)).collect()}
    assert verdicts[98] == "block" and verdicts[99] == "allow"


def test_a_few_toxic_pages_make_no_rule(spark):
    labelled = [(f"http://rare.site{k}.test/", True) for k in range(5)] + [(f"http://calm.site{k}.test/", False) for k in range(50)]
    pages = spark.createDataFrame([("http://rare.other.test/",)], "url string")
    assert url_filter.judge_urls(pages, spark.createDataFrame(labelled, "url string, blocked boolean")).first()["verdict"] == "allow"
