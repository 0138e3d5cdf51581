"""Toxic web pages, found by their words, as labels for the addresses they stand at.

A logistic regression on the words of labelled documents is applied to the
visible text of pages. All of it runs in Spark's own expressions and models.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimvault.llm.store import stored

#: Labels that the model is fitted on, about; of more, an even share of the ids is taken.
LABELS = 100_000
#: Words are hashed into so many features. The penalty leaves only words that tell much.
FEATURES, PENALTY = 1 << 18, 0.01

_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def visible_text(html: Column) -> Column:
    """The text between the tags of a page."""
    return F.regexp_replace(html, _MARKUP, " ")


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELS) -> PipelineModel | None:
    """A model of toxic texts from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    A document with several labels is toxic if one of them says so; rows
    without an id or a label are left out. Without both toxic and other
    documents there is nothing to learn, and the result is None.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("double")).alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", _words(F.col("text")).alias("words"))
    rows = stored(hashing.transform(rows).select("toxic", "features"))
    if rows.select("toxic").distinct().count() < 2:
        return None
    regression = LogisticRegression(labelCol="toxic", regParam=PENALTY, elasticNetParam=1.0, maxIter=50)
    return PipelineModel([hashing, regression.fit(rows)])


def label_addresses(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """(url, blocked) for every row of ``pages`` (url, html): whether its text is toxic. A page without text is not."""
    judged = model.transform(pages.select("url", _words(visible_text(F.col("html"))).alias("words")))
    return judged.select("url", (F.col("prediction") == 1).alias("blocked"))
