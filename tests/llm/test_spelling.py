"""Spelling variants against a comparison of all pairs of words."""

import random

from dimvault.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict, times: int = 10) -> set:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words() -> dict:
    """Words invented for the test: a few letters only, so that many are near each other, some very long."""
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(7, 9))) for _ in range(700)}
    words |= {"a" * k for k in range(7, 12)} | {"a" * 90, "a" * 91, "a" * 45 + "b" + "a" * 45, "b" + "a" * 90, "a" * 2000}
    counts = {w: draw.choice([2, 2, 3, 20, 25, 300, 5000]) for w in sorted(words)}
    return counts | {"abandons": 2, "abandon": 20, "abandonn": 200, "abandoned": 2}


def test_variants_against_all_pairs(spark):
    counts = made_up_words()
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    want = expected(counts)
    assert sum(form is not None and root != form for _, form, root, *_ in want) > 5
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_texts(spark):
    texts = ["Naïvely NAÏVELY naïvely, x-ray", None, "", "sandwich1Sandwich́sandwich", "short short"]
    counts = word_counts(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long"))
    assert {tuple(r) for r in counts.collect()} == {("naïvely", 2), ("sandwich", 3)}
