"""Rules mined from labelled addresses. All addresses are made up for the test."""

from __future__ import annotations

from dimvault.llm import url_filter


def test_labelled_addresses_block_further_pages(spark):
    labels = [(f"http://casino.site{k}.test/play", True) for k in range(20)] + [(f"http://garden.site{k}.test/play", False) for k in range(20)]
    urls = ["http://casino.other.test/new", "http://garden.other.test/new", "http://casino.example.net/en/a", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    verdicts = lambda labelled: {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages, labelled).collect()}
    assert verdicts(spark.createDataFrame(labels, "url string, blocked boolean")) == dict(zip(urls, ["block", "allow", "allow", "allow"]))
    assert verdicts(None) == dict.fromkeys(urls, "allow")
