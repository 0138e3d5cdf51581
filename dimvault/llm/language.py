"""Language of web pages by Bayesian fusion of the text with what the page and its address declare.

Four kinds of evidence are added up as logarithms: the likelihood of the
text's character trigrams, the declared markup language, the language code in
the address, and a prior for the host. Host priors are smoothed towards their
domain and that towards all pages, from sums by grouped aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.llm import textscan
from dimvault.llm.store import stored
from dimvault.llm.url_filter import with_address

#: Trigrams are hashed into so many counters, which bounds the model's size.
COUNTERS = 1 << 14
#: How much likelier the true language is than another one to be declared in the markup and in the address.
DECLARED, ADDRESS = 20.0, 5.0
#: Endings of hosts that are not named as their country's language.
COUNTRIES = {"uk": "en", "us": "en", "ie": "en", "au": "en", "nz": "en", "at": "de", "mx": "es", "ar": "es", "cl": "es", "br": "pt", "jp": "ja", "cz": "cs"}
#: Pages that the wider group counts for in a narrower group's prior.
PRIOR_PAGES = 20.0
#: Text counts as if it had at most so many independent trigrams, since neighbours are not independent.
TRIGRAMS = 60.0

_MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;|&#\d+;")
_DECLARED = re.compile(r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counter of every trigram of bytes in lower case, and the text it is in."""
    data, offsets = textscan.text_bytes(texts)
    data = textscan.LOWER[data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    counter = ((data[:-2] * 961 + data[1:-1]) * 961 + data[2:]) * np.uint32(2654435761) >> np.uint32(18)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:-2] == owner[2:]
    return counter[inside].astype(np.int64), owner[:-2][inside]


def _language_counts(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), COUNTERS), np.int64)
        for batch in (part for whole in batches for part in textscan.slices(whole)):
            number = np.array([languages.index(x) for x in batch["lang"].to_pylist()])
            counter, owner = _trigrams(batch["text"])
            totals += np.bincount(number[owner] * COUNTERS + counter, minlength=totals.size).reshape(totals.shape)
        language, counter = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int64()), pa.array(counter, pa.int64()), pa.array(totals[language, counter])],
            ["language", "counter", "n"],
        )

    return run


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` (lang, text) and the log-likelihood of each trigram counter in each of them."""
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(row[0] for row in docs.select("lang").distinct().collect())
    counts = np.ones((len(languages), COUNTERS))
    sums = docs.mapInArrow(_language_counts(languages), "language long, counter long, n long").groupBy("language", "counter").agg(F.sum("n"))
    for language, counter, n in sums.collect():  # languages times COUNTERS rows at most
        counts[language, counter] += n
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _evidence(languages: list[str], model: np.ndarray):
    """Text and declarations of each page as one log-likelihood for each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in textscan.slices(whole, "html")):
            pages = [page or "" for page in batch["html"].to_pylist()]
            counter, owner = _trigrams(pa.array([_MARKUP.sub(" ", page) for page in pages], pa.string()))
            n = np.bincount(owner, minlength=len(pages))
            score = np.stack([np.bincount(owner, row[counter], len(pages)) for row in model], 1).astype(float)
            score *= np.minimum(1, TRIGRAMS / np.maximum(n, 1))[:, None]
            for row, (page, host, path) in enumerate(zip(pages, batch["host"].to_pylist(), batch["path"].to_pylist())):
                found = _DECLARED.search(page)
                declared, ending = found[1].lower() if found else "", host.rsplit(".", 1)[-1]
                address = {*path.lower().split("/"), COUNTRIES.get(ending, ending)}
                score[row] += [np.log(DECLARED) * (x == declared) + np.log(ADDRESS) * (x in address) for x in languages]
            flat = pa.array((score - score.max(1, keepdims=True)).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(pages) + 1, dtype=np.int32) * len(languages)), flat)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], lists], ["page_id", "host", "evidence"])

    return run


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """(page_id, host, lang, probability) for every page.

    ``pages`` has page_id, url and html. Null or empty ones give no evidence,
    so such a page gets the likeliest language of its host, its domain or all
    pages. Of equally likely languages the first by name is taken. Repeated
    rows stay; further columns are ignored.
    """
    seen = stored(
        with_address(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
        .select("page_id", "host", "path", "html").mapInArrow(_evidence(languages, model), "page_id long, host string, evidence array<double>")
    )
    size = len(languages)
    domain = F.array_join(F.slice(F.split("host", r"\."), -2, 2), ".")
    domain = F.when(F.size(F.split("host", r"\.")) < 2, F.col("host")).otherwise(domain)
    likely = F.transform("evidence", lambda x: F.exp(x))
    total = F.aggregate(likely, F.lit(0.0), lambda a, x: a + x)
    shares = seen.select("host", domain.alias("domain"), F.transform(likely, lambda x: x / total).alias("share"))
    sums = lambda names: [F.sum(F.coalesce(F.get(names, F.lit(k)), F.lit(0.0))) for k in range(size)]
    by_host = stored(shares.groupBy("domain", "host").agg(F.count("*").alias("n"), F.array(*sums("share")).alias("share")))
    by_domain = by_host.groupBy("domain").agg(F.sum("n").alias("domain_n"), F.array(*sums("share")).alias("domain_share"))
    whole = by_host.agg(F.sum("n"), *sums("share")).first()
    everywhere = F.array(*(F.lit((x + 1.0) / (whole[0] + size)) for x in whole[1:])) if whole[0] else F.array(*[F.lit(1.0 / size)] * size)
    smooth = lambda own, n, wider: F.zip_with(own, wider, lambda a, b: (a + PRIOR_PAGES * b) / (n + PRIOR_PAGES))
    priors = by_host.join(by_domain, "domain").select(
        "host", smooth("share", F.col("n"), smooth("domain_share", F.col("domain_n"), everywhere)).alias("prior")
    )
    fused = F.zip_with("evidence", "prior", lambda e, p: F.exp(e) * p)
    judged = seen.join(priors, "host").select("page_id", "host", fused.alias("fused"))
    names, best = F.array(*map(F.lit, languages)), F.array_max("fused")
    return judged.select(
        "page_id", "host", F.get(names, F.array_position("fused", best).cast("int") - 1).alias("lang"),
        (best / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with text likelihoods learnt from all documents of known language."""
    languages, model = learn_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    return identify_languages(spark.read.parquet(f"{folder}/pages.parquet"), languages, model)
