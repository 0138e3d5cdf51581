"""Credentials inside long tokens. All credentials and paths are made up for the test."""

from __future__ import annotations

import random

from dimvault.llm import secrets


def test_credential_behind_a_long_path_is_found(spark):
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789") for _ in range(40))
    path = lambda n: "/".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(4, 9))) for _ in range(n))
    texts = [f"token: {key()}" for _ in range(150)] + [path(rng.randrange(4, 20)) for _ in range(150)]
    before, hidden, after = path(16) + "/", key(), "/" + path(16)
    texts += [f"see {before}{hidden}{after} there", f"see {hidden}{after} there", f"see {before}{after} there"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["secrets"]] for r in found.where("doc_id >= 150").collect()}
    assert not any(spans[k] for k in range(150, 300)) and not spans[302]
    for doc_id, at in ((300, 4 + len(before)), (301, 4)):
        [(start, end)] = spans[doc_id]
        assert start <= at and end >= at + len(hidden) and end - start <= 2 * secrets.SCORED
