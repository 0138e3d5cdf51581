"""Credentials in texts: fixed patterns, and formats learnt from what the patterns find.

The learner infers a grammar for each kind of credential: it builds the prefix
tree of labelled examples and merges states whose continuations are
statistically alike, which gives a probabilistic automaton. Every other long
token of the corpus is then scored by how much likelier it is as a credential
than as an ordinary token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.llm import textscan
from dimvault.llm.store import stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ["assign", "access", "hex", "format"]

#: Shortest candidate, and the most characters that are scored at once.
SHORTEST, SCORED = 16, 64
#: Distinct examples of each kind that the grammars are learnt from.
EXAMPLES = 400
#: Bits by which a candidate must be likelier as a credential than as an ordinary token.
MARGIN = 12.0

TOKEN_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Part of a long token that may be a credential by itself.
PART = re.compile(r"[^/=.]+")
_IN_TOKEN = np.zeros(256, bool)
_IN_TOKEN[list(TOKEN_CHARACTERS.encode())] = True
#: Characters that the grammars do not tell apart.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/", "_", ".", "=", "-"]
_CLASS = np.full(256, len(CLASSES), np.int64)
for _number, _members in enumerate(CLASSES):
    _CLASS[list(_members.encode())] = _number


class Grammar:
    """A probabilistic automaton learnt from example strings."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self._bound = sqrt(0.5 * log(2 / confidence))
        self._seen, self._ends, self._next = [0], [0], [{}]
        for example in examples:
            state = 0
            self._seen[0] += 1
            for symbol in _CLASS[list(example[:SCORED].encode())].tolist():
                if symbol not in self._next[state]:
                    self._next[state][symbol] = [len(self._seen), 0]
                    self._seen.append(0)
                    self._ends.append(0)
                    self._next.append({})
                self._next[state][symbol][1] += 1
                state = self._next[state][symbol][0]
                self._seen[state] += 1
            self._ends[state] += 1
        self._merge()
        self._tabulate()

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._seen[a], self._seen[b]
            slack = self._bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self._ends[a] / n - self._ends[b] / m) > slack:
                return False
            for symbol in self._next[a].keys() | self._next[b].keys():
                x, y = self._next[a].get(symbol), self._next[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > slack:
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def _merge(self) -> None:
        """Take states in breadth-first order; fold each into the first kept state that is alike, or keep it."""
        kept, at = [0], 0
        waiting = [(0, symbol) for symbol in sorted(self._next[0])]
        while at < len(waiting):
            parent, symbol = waiting[at]
            at += 1
            state = self._next[parent][symbol][0]
            if state in kept:
                continue
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept.append(state)
                waiting += [(state, s) for s in sorted(self._next[state])]
                continue
            self._next[parent][symbol][0] = twin
            fold = [(twin, state)]
            while fold:
                into, old = fold.pop()
                self._seen[into] += self._seen[old]
                self._ends[into] += self._ends[old]
                for s, (child, count) in self._next[old].items():
                    if s in self._next[into]:
                        self._next[into][s][1] += count
                        fold.append((self._next[into][s][0], child))
                    else:
                        self._next[into][s] = [child, count]
                        if into in kept:
                            waiting.append((into, s))
        self._kept = kept

    def _tabulate(self) -> None:
        rows = {state: row for row, state in enumerate(self._kept)}
        shape = (len(rows), len(CLASSES) + 1)
        self.target, self.bits = np.zeros(shape, np.int64), np.zeros(shape)
        self.end_bits = np.zeros(len(rows))
        for state, row in rows.items():
            whole = self._seen[state] + 0.01 * (len(CLASSES) + 2)
            self.bits[row] = np.log2(0.01 / whole)
            self.end_bits[row] = np.log2((self._ends[state] + 0.01) / whole)
            for symbol, (child, count) in self._next[state].items():
                self.target[row, symbol] = rows.get(child, 0)
                self.bits[row, symbol] = np.log2((count + 0.01) / whole)

    def score(self, tokens: list[str]) -> np.ndarray:
        """Base-2 logarithm of each token's likelihood, all tokens stepped through the automaton together."""
        state, total = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
        padded = np.array([t[:SCORED].encode("ascii", "replace") for t in tokens], f"S{SCORED}")
        symbols = padded.view(np.uint8).reshape(len(tokens), SCORED)
        for column in symbols.T:
            going = np.flatnonzero(column)
            symbol = _CLASS[column[going]]
            total[going] += self.bits[state[going], symbol]
            state[going] = self.target[state[going], symbol]
        return total + self.end_bits[state]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pattern matches, and as kind "format" every other long token."""
    for batch in (part for whole in batches for part in textscan.slices(whole)):
        data, offsets = textscan.text_bytes(batch["text"])
        ids, texts = batch["doc_id"].to_pylist(), batch["text"]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = _IN_TOKEN[data]
        edges = np.diff(inside)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        # A run of token characters may span two texts: cut it where a text begins.
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        start, end = np.sort(np.append(start, cuts)), np.sort(np.append(end, cuts))
        long = end - start >= SHORTEST
        start, end = start[long], end[long]
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        owner = np.searchsorted(offsets, start, "right") - 1
        rows = []
        for row, a, b in zip(owner.tolist(), start.tolist(), end.tolist()):
            token, at = data[a:b].tobytes().decode(), int(letters[a] - letters[offsets[row]])
            spans = [("access", m) for m in ACCESS.finditer(token) if m.end() - m.start() >= 16] if "AKIA" in token else []
            spans += [("hex", m) for m in HEX.finditer(token) if m.end() - m.start() >= 32]
            rows += [(ids[row], kind, at + m.start(), at + m.end(), m[0]) for kind, m in spans]
            rows.append((ids[row], "format", at, at + len(token), token))
        for doc_id, text in zip(ids, texts.to_pylist()):
            if text and any(word in (small := text.lower()) for word in KEYWORDS):
                matches = (m for m in ASSIGN.finditer(text) if len(m[2]) >= 8)
                rows += [(doc_id, "assign", m.start(), m.end(), m[2]) for m in matches]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 5, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            )], ["doc_id", "kind", "start", "end", "value"],
        )


def _stretches(token: str) -> list[tuple[int, int]]:
    """What is scored of a token: all of it at once, or if it's too long, overlapping stretches and its parts."""
    if len(token) <= SCORED:
        return [(0, len(token))]
    parts = [m.span() for m in PART.finditer(token)]
    starts = {*range(0, len(token) - SCORED, SCORED // 2), len(token) - SCORED, *(start for start, _ in parts)}
    found = {(start, min(start + SCORED, len(token))) for start in starts} | {(a, min(b, a + SCORED)) for a, b in parts}
    return sorted((a, b) for a, b in found if b - a >= SHORTEST)


def _scored(credentials: list[Grammar], ordinary: Grammar, margin: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = batch["value"].tolist()
            places = np.array([(row, a, b) for row, token in enumerate(tokens) for a, b in _stretches(token)], np.int64).reshape(-1, 3)
            texts = [tokens[row][a:b] for row, a, b in places.tolist()]
            likeliest = np.max([grammar.score(texts) for grammar in credentials], axis=0)
            # A span reaches from the first stretch that looks like a credential to the last.
            places = pd.DataFrame(places[likeliest - ordinary.score(texts) >= margin], columns=["row", "from", "until"])
            spans = places.groupby("row").agg({"from": "min", "until": "max"})
            found = batch.iloc[spans.index].copy()
            start = found["start"].to_numpy()
            found["start"], found["end"] = start + spans["from"].to_numpy(), start + spans["until"].to_numpy()
            yield found

    return run


def _examples(found: DataFrame, kind: str, number: int) -> list[str]:
    """Distinct values of a kind, those with the least hashes."""
    values = found.where(F.col("kind") == kind).select("value").distinct()
    return [row[0] for row in values.orderBy(F.xxhash64("value"), "value").limit(number).collect()]


def find_secrets(docs: DataFrame, examples: int = EXAMPLES, margin: float = MARGIN) -> DataFrame:
    """(doc_id, secrets): for each document its spans (start, kind, end), in order of start and then kind.

    ``kind`` is an index into ``KINDS``; positions count code points, the end
    is exclusive. Spans of different kinds may overlap; a learnt span
    ("format") overlaps no other. A document without secrets, or with a null
    text, has an empty list. The grammars are learnt from at most ``examples``
    distinct values of each kind; every candidate is scored, whatever its
    length, and of a long one only the stretch like a credential is a span. ``doc_id`` must be
    unique and not null; further columns are ignored.
    """
    schema = "doc_id long, kind string, start long, end long, value string"
    found = stored(docs.select("doc_id", "text").mapInArrow(_found, schema))
    matched, other = found.where("kind <> 'format'"), found.where("kind = 'format'")
    taken = matched.select("doc_id", F.col("start").alias("from"), F.col("end").alias("until"))
    other = other.join(taken, (other["doc_id"] == taken["doc_id"]) & (F.col("start") < F.col("until")) & (F.col("from") < F.col("end")), "left_anti")
    samples = [sample for kind in KINDS[:3] if (sample := _examples(matched, kind, examples))]
    if samples:
        ordinary = Grammar(_examples(other, "format", examples))
        matched = matched.union(other.mapInPandas(_scored([Grammar(s) for s in samples], ordinary, margin), schema))
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    spans = matched.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", kind.alias("kind"), "end"))).alias("secrets")
    )
    none = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    return docs.select("doc_id").join(spans, "doc_id", "left").withColumn("secrets", F.coalesce("secrets", none))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows with ``mark`` in place of every secret; overlapping secrets get one mark. All columns stay."""
    found = find_secrets(docs).where(F.size("secrets") > 0)
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))  # so that no column can clash with ``found``
    text, start = F.col("text"), F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("until"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, (state["until"] + 1).cast("int"), (span["start"] - state["until"]).cast("int"))
        return (
            F.when(span["start"] >= state["until"], F.struct(F.concat(state["done"], kept, F.lit(mark)).alias("done"), span["end"].alias("until")))
            .otherwise(F.struct(state["done"].alias("done"), F.greatest(state["until"], span["end"]).alias("until")))
        )

    clean = F.aggregate(
        "secrets", start, replace,
        lambda s: F.concat(s["done"], F.substring(text, (s["until"] + 1).cast("int"), F.length(text))),
    )
    clean = F.when(F.col("secrets").isNull(), text).otherwise(clean)
    return rows.join(found, "doc_id", "left").select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers, digests and spans of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("format"))
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )
