"""The text operators against brute-force statements of their results, on small rows made up here.

All texts, chat turns and credentials below are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from dimvault.llm import chat, decontamination, graph, near_duplicates, packing, quality, repeats, secrets, token_files, url_filter
from dimvault.llm.tokens import Encoder

TOKENIZER = os.environ.get("TOKENIZER_DIR")
needs_tokenizer = pytest.mark.skipif(not TOKENIZER, reason="TOKENIZER_DIR names no tokenizer folder")
DOCS = "doc_id long, text string, window string"
WORDS = ["amber", "birch", "cedar", "dune", "ember", "fjord", "grove", "harbor", "isle", "juniper", "kelp", "lagoon"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, an empty, a null, a blank and a one-word text, with a column whose name operators use inside."""
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [base, base, near, prose(2, 120), "", None, " \n\t", "word", "word", prose(3, 3000), "a\n\na\nb b b b b b b"]
    return spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_reach_the_least_node(spark):
    edges = [(k, k + 1) for k in range(20, 40)] + [(7, 9), (9, 7), (3, 3), (9, 50), (50, 20)]
    got = {row["node"]: row["component"] for row in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {node: 7 for node in {7, 9, 50, *range(20, 41)}}


@pytest.mark.parametrize("unit_shingles", [600_000, 150])
def test_near_duplicates_are_grouped(docs, unit_shingles):
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs, 5, 80, unit_shingles).collect()}
    assert got == {k: ({1: 0, 2: 0, 8: 7}.get(k, k), k not in (1, 2, 8)) for k in range(11)}


def test_quality_counts_match_a_plain_count(docs):
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    for row in quality.judge_quality(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]])
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


@pytest.mark.parametrize("stretches", [20_000, 1])
def test_repeats_match_a_plain_search(docs, stretches):
    length, texts = 64, {row["doc_id"]: (row["text"] or "").encode() for row in docs.collect()}
    seen = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for row in repeats.cut_repeats(docs, length, stretches).collect():
        text = texts[row["doc_id"]]
        gone = {k + j for k in range(len(text) - length + 1) if seen[text[k : k + length]] > 1 for j in range(length)}
        kept = hashlib.sha256(bytes(byte for at, byte in enumerate(text) if at not in gone)).hexdigest()
        spans = sum(at - 1 not in gone for at in gone)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (len(text), len(gone), spans, kept)


def test_passage_in_many_surroundings_is_cut_out_at_its_exact_ends(spark):
    """More stretches share the passage's anchors than one suffix array may hold; some texts share more than the passage."""
    passage, length = prose(11, 14), 64
    texts = [f"{prose(100 + k % 35, 12)} {passage} {prose(200 + k % 28, 12)}" for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for row in repeats.cut_repeats(docs, length, 8).collect():
        text = texts[row["doc_id"]]
        gone = {k + j for k in range(len(text) - length + 1) if seen[text[k : k + length]] > 1 for j in range(length)}
        kept = "".join(letter for at, letter in enumerate(text) if at not in gone)
        assert len(passage) <= row["n_removed"] == len(gone)
        assert row["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(5)
    for k in range(30):
        data = np.append(rng.integers(97, 98 + k % 4, rng.integers(1, 200)), 255).astype(np.uint8)
        suffixes = [data.tobytes()[at : at + 24] for at in repeats.suffix_array(data, 24)]
        assert suffixes == sorted(suffixes) and len(suffixes) == len(data)


def test_reparameterised_question_is_found(spark):
    question = "if a farmer named Alice sells 12 baskets and then 12 more on market day how many baskets did Alice sell in 3 weeks"
    changed = question.replace("Alice", "Robert").replace("12", "40").replace("3 weeks", "5 weeks")
    broken = changed.replace("then 40", "then 41")
    rows = [(1, f"intro words here {changed} and more"), (2, f"start {broken} end"), (3, prose(4, 80)), (4, None), (5, "")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, question), (10, None)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 9)]


def leaks(spark, questions: list[str], texts: list[str]) -> set[tuple[int, int]]:
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    return {(r["doc_id"], r["item_id"]) for r in found.collect()}


APPLES = "Tom has 5 apples and 3 pears. Tom buys 4 more apples. Anna gives him 2 pears. How many apples does Tom have now?"


def test_names_that_begin_sentences_may_change(spark):
    changed = APPLES.replace("Tom", "Paul").replace("Anna", "Vera")
    assert leaks(spark, [APPLES], [f"Some words before. {changed} And after.", APPLES.replace("Tom buys", "Anna buys")]) == {(0, 0)}


def test_longer_names_and_inserted_words_do_not_split_a_question(spark):
    longer = APPLES.replace("Tom", "Mary Ann").replace("Anna gives", "Vera gives")
    inserted = APPLES.replace("more apples.", "more apples there.")
    assert leaks(spark, [APPLES], [f"Before. {longer} After.", f"Before. {inserted} After."]) == {(0, 0), (1, 0)}


def test_short_and_number_only_questions_are_found_inside_texts(spark):
    questions = ["What is the capital city of France?", "12 pounds 7 ounces plus 3 pounds 9 ounces equals 16 pounds"]
    texts = [f"{prose(5, 30)}. {question} {prose(6, 30)}" for question in questions]
    assert leaks(spark, questions, [*texts, texts[1].replace("plus 3", "plus 4"), prose(7, 50)]) == {(0, 0), (1, 1)}


def test_chat_round_trip_with_control_strings(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<\\|im_start|>", r"<\\\|im_end|> é", "", None]
    turns = spark.createDataFrame([(1, k, "assistant", text) for k, text in enumerate(texts)], "conv_id long, turn long, role string, text string")
    rows = sorted(chat.format_turns(turns).collect(), key=lambda r: r["turn"])
    assert [chat.unescape(r["formatted"][r["loss_start"] : r["loss_end"]]) for r in rows] == [t or "" for t in texts]
    assert all(r["formatted"].count("<|im_end|>") == 1 for r in rows)


def test_longest_url_rule_wins(spark):
    urls = ["https://a.NET/x", "http://www.example.net/en/1?q", "http://x.org/fr/", "http://notexample.com/de/", "nothing", None, "http://a.net"]
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [got[u][0] for u in urls] == ["net/", "example.net/en/", "org/fr/", None, None, None, None]
    assert got[urls[0]][1] == "block" and got[urls[1]][1] == "allow"


def test_grammar_tells_held_out_credentials_from_words():
    rng = random.Random(2)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(120)]
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(16, 30))) for _ in range(120)]
    credential, ordinary = secrets.Grammar(keys[:80]), secrets.Grammar(words[:80])
    margin = lambda tokens: credential.score(tokens) - ordinary.score(tokens)
    assert (margin(keys[80:]) > secrets.MARGIN).all() and (margin(words[80:]) < secrets.MARGIN).all()


def test_secrets_are_replaced(spark):
    rows = [(1, "é password = hunter2hunter2 end", 5), (2, None, 5), (3, "token: short", 5)]
    got = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()}
    assert got == {1: "é [secret] end", 2: None, 3: "token: short"}


@needs_tokenizer
def test_packing_is_gapless_and_whole(docs):
    rows = packing.pack_documents(docs, TOKENIZER, 256).collect()
    texts = [row["text"] for row in docs.orderBy("doc_id").collect()]
    sizes = {k: len(ids) // 4 + 1 for k, ids in enumerate(Encoder(TOKENIZER).encode(texts))}
    assert Counter({k: sum(r["length"] for r in rows if r["doc_id"] == k) for k in sizes}) == Counter(sizes)
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for offset, length in sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence):
            assert offset == end
            end += length
        assert end <= 256


@needs_tokenizer
def test_documents_are_counted_across_byte_ranges_of_flat_files(docs, spark, tmp_path):
    folder = str(tmp_path / "token files")
    places = {(r["file"], r["start"]): r["doc_id"] for r in token_files.write_token_files(docs, TOKENIZER, folder).collect()}
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    sizes = dict(zip(texts, (len(ids) // 4 for ids in Encoder(TOKENIZER).encode(texts.values()))))
    for block_ids in (1, 50, 1 << 18):
        counted = token_files.count_tokens(token_files.read_token_files(spark, folder, block_ids)).collect()
        assert {places[r["file"].split("/")[-1], r["start"]]: r["n_tokens"] for r in counted} == sizes
        assert len(counted) == len(sizes)


@needs_tokenizer
def test_no_documents_give_no_counts(no_docs, spark, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert token_files.document_token_counts(spark, str(tmp_path)).count() == 0


def test_ids_after_the_last_separator_are_a_document(spark, tmp_path):
    np.array([5, 0, 0, 7, 8, 9], "<u2").tofile(tmp_path / "a")
    np.array([0], "<u2").tofile(tmp_path / "b")
    (tmp_path / "empty").touch()
    counted = token_files.count_tokens(token_files.read_token_files(spark, str(tmp_path), 2), separator=0).collect()
    assert sorted((r["file"][-1], r["start"], r["n_tokens"]) for r in counted) == [("a", 0, 1), ("a", 2, 0), ("a", 3, 3), ("b", 0, 0)]


@needs_tokenizer
def test_empty_tables_give_empty_results(no_docs, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicates.near_duplicate_groups(no_docs), quality.judge_quality(no_docs), repeats.cut_repeats(no_docs),
        decontamination.find_leaks(no_docs, items), secrets.find_secrets(no_docs), packing.pack_documents(no_docs, TOKENIZER),
        url_filter.judge_urls(spark.createDataFrame([], "url string")),
    ):
        assert result.count() == 0
