"""Languages on held-out pages, and links and credentials against plain searches, on small rows made up here.

All pages, texts and credentials below are invented for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from dimvault.llm import chat, decontamination, language, near_duplicates, secrets

SENTENCES = {
    "en": "the old keeper walked with his lantern through the quiet street and thought about the weather that would follow",
    "de": "der alte Wärter ging mit seiner Laterne durch die stille Straße und dachte über das Wetter nach das folgen würde",
    "fr": "le vieux gardien marchait avec sa lanterne dans la rue calme et pensait au temps que les nuages allaient apporter",
}


def sentence(lang: str, rng: random.Random, n: int = 30) -> str:
    return " ".join(rng.choice(SENTENCES[lang].split()) for _ in range(n))


def test_held_out_pages_get_their_language(spark):
    rng = random.Random(11)
    docs = [(lang, sentence(lang, rng)) for lang in SENTENCES for _ in range(20)] + [(None, "x"), ("en", None)]
    languages, model = language.learn_languages(spark.createDataFrame(docs, "lang string, text string"))
    assert languages == ["de", "en", "fr"]
    truth = {k: list(SENTENCES)[k % 3] for k in range(60)}
    pages = [(k, f"https://site{k}.example/a", f"<p>{sentence(lang, rng)}</p>") for k, lang in truth.items()]
    pages += [(100, None, None), (101, "https://only.example/fr/1", None), (102, "no address", '<html lang="de"></html>'), (102, "no address", '<html lang="de"></html>')]
    rows = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), languages, model).collect()
    got = {row["page_id"]: row["lang"] for row in rows}
    assert len(rows) == len(pages) and all(0 < row["probability"] <= 1 for row in rows)
    assert sum(got[k] == lang for k, lang in truth.items()) >= 57
    assert got[100] in languages and (got[101], got[102]) == ("fr", "de")


def test_no_pages_and_no_turns_give_no_rows(spark):
    languages, model = language.learn_languages(spark.createDataFrame([("en", "some text")], "lang string, text string"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert language.identify_languages(pages, languages, model).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_turns(turns)).count() == 0


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(8):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        for changes in range(0, 16, 2):
            copy = list(base)
            for at in rng.sample(range(120), changes):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [set(zip(text.split(), text.split()[1:])) for text in texts]
    least = list(range(len(texts)))
    linked = [(a, b) for a, b in combinations(least, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row for row in near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()}
    assert [got[k]["component_id"] for k in range(len(texts))] == least
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


def test_fixed_patterns_match_a_plain_search(spark):
    key, digest = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2
    texts = [
        f"é API-KEY='{key}' apikey: {digest}, {digest}", f"{key}AKIA{key} Token = short", f"x{digest}G{digest}a", f"SECRET\":\"{digest}-{key}",
        "passwd=aaaaaaaa password:bbbbbbbb=token=cccccccc", "", None, digest, "f" * 9,
    ]
    patterns = [(secrets.ASSIGN, lambda m: len(m[2]) >= 8), (secrets.ACCESS, lambda m: len(m[0]) >= 16), (secrets.HEX, lambda m: len(m[0]) >= 32)]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        expected = sorted((m.start(), kind, m.end()) for kind, (p, good) in enumerate(patterns) for m in p.finditer(text) if good(m))
        assert [tuple(s) for s in row["secrets"] if s["kind"] < 3] == expected


def test_pages_without_text_get_the_language_of_their_address(spark):
    languages = ["de", "en"]
    model = np.log(np.full((2, language.COUNTERS), 1 / language.COUNTERS))
    pages = [(1, "https://news.example.de/a", None), (2, "https://shop.example.co.uk/b", ""), (3, "https://example.org/en/c", None)]
    found = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), languages, model)
    assert {r["page_id"]: r["lang"] for r in found.collect()} == {1: "de", 2: "en", 3: "en"}


def test_benchmark_items_of_one_template_are_reported_together(spark):
    text = "a farmer keeps {} hens and sells {} eggs each day so how many eggs are left after {} days of rain"
    items = [(5, text.format(12, 9, 3)), (6, text.format(40, 30, 8)), (7, "which of the quiet rivers near the old mill runs north past the broken bridge")]
    docs = [(1, "some words first and then " + text.format(40, 30, 8) + " and more words"), (2, "nothing of the kind is written here")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["item_ids"]) for r in found.collect()] == [(1, 5, [5, 6])]


def test_many_weakly_similar_texts_are_compared_in_few_places(spark):
    """Made-up texts that chain into one group of candidates, though no two of them are near-duplicates."""
    draw = np.random.default_rng(8)
    texts = [(i, " ".join(f"w{a} w{a}x" for a in draw.choice(130, 45, replace=False))) for i in range(1500)]
    docs = spark.createDataFrame(texts + [(5000 + i, t + " end") for i, t in texts[:3]], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs, shingle_words=1).collect()}
    sets = {i: set(t.split()) for i, t in map(tuple, docs.collect())}
    assert all(groups[5000 + i] == i for i in range(3))
    assert all(groups[i] == i for i in range(1500))
    assert max(len(sets[0] & sets[i]) / len(sets[0] | sets[i]) for i in range(1, 1500)) > 0.3
