"""The text operators against brute-force versions and round trips.

All texts are made up for the tests, personal data and chat turns included.
"""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
import sentencepiece
from pyspark.sql import functions as F

from rainmill.llm import (byte_bpe, chat_format, decontamination, licenses, ngram_join, passages,
                          personal_data, quality, suffix_dedup, token_counts)
from rainmill.llm.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, kept string"


def frame(spark, texts):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = [" ".join(rng.choice("abcdefg") + rng.choice("xyz") + str(rng.randint(0, 9))
                     for _ in range(rng.randint(1, 120))) for _ in range(40)]
    shared = " ".join(f"shared{i}" for i in range(60))
    return [*made, made[3], made[3], made[5] + " tail", f"{made[6]} {shared}",
            f"{shared}\n{made[7]}", "é" * 500, "é" * 450, None, "", "one", " \n\t ",
            "again and " * 400]


def windows(items, size):
    return [tuple(items[i:i + size]) for i in range(len(items) - size + 1)]


def repeats(sequences, size):
    """Per sequence, which places a window that occurs twice covers."""
    seen = {}
    for s in sequences:
        for w in windows(s, size):
            seen[w] = seen.get(w, 0) + 1
    result = []
    for s in sequences:
        gone = [False] * len(s)
        for i, w in enumerate(windows(s, size)):
            if seen[w] > 1:
                gone[i:i + size] = [True] * size
        result.append(gone)
    return result


def test_repeated_passages_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in passages.remove_repeated_passages(frame(spark, texts), 12).collect()}
    words = [WORDS.findall(t or "") for t in texts]
    for i, gone in enumerate(repeats(words, 12)):
        kept = " ".join(w for w, g in zip(words[i], gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words[i]), sum(gone), kept)


@pytest.mark.parametrize("stretch_bytes", [0, 500, 1 << 22])
def test_repeated_bytes_match_brute_force(spark, texts, stretch_bytes):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(
        frame(spark, texts), length=60, stretch=8, stretch_bytes=stretch_bytes).collect()}
    data = [(t or "").encode() for t in texts]
    for i, gone in enumerate(repeats(data, 60)):
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (
            len(data[i]), sum(gone), kept)


def test_no_shard_takes_a_crowded_stretch(spark, monkeypatch):
    footer = "All rights of this footer are reserved by its author."
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefgh", k=60)) + footer + "".join(rng.choices("abcdefgh", k=60))
             for _ in range(300)]
    sort = suffix_dedup.unique_windows

    def bounded(joined, *rest):
        assert len(joined) < 10_000
        return sort(joined, *rest)

    monkeypatch.setattr(suffix_dedup, "unique_windows", bounded)
    got = suffix_dedup.remove_repeated_bytes(frame(spark, texts), length=80, stretch=16,
                                             stretch_bytes=1_000).collect()
    gone = repeats([t.encode() for t in texts], 80)
    assert {r.doc_id: r.n_removed for r in got} == {i: sum(g) for i, g in enumerate(gone)}


@pytest.mark.parametrize("block", [3, 2048])
def test_near_duplicate_groups_match_all_pairs(spark, texts, block):
    rng = random.Random(3)
    base = texts[0].split() * 2
    copies = [" ".join(w if rng.random() > 0.02 else "other" for w in base) for _ in range(12)]
    texts = texts + copies
    got = {r.doc_id: r for r in ngram_join.group_near_duplicates(
        frame(spark, texts), block=block).collect()}
    sets = []
    for t in texts:
        words = WORDS.findall((t or "").lower())
        sets.append(set(windows(words, min(4, len(words)))) if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (1, two), (2, two), (None, three), (None, three), (3, one),
            (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, one), (1, two), (None, three), (None, None), (4, "")], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(60)}


def test_benchmark_spans_match_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        items = [(str(k), [rng.choice("abc") for _ in range(rng.randint(0, 6))]) for k in range(4)]
        words = [rng.choice("abcd") for _ in range(14)]
        hit, found = set(), set()
        for item, own in items:
            for w in windows(own, min(3, len(own))) if own else []:
                for i in range(len(words) - len(w) + 1):
                    if tuple(words[i:i + len(w)]) == w:
                        hit |= set(range(i, i + len(w)))
                        found.add(item)
        spans, ids = decontamination.ItemIndex(items, 3).match(words)
        assert ({x for a, b in spans for x in range(a, b)}, ids) == (hit, found)


def test_decontamination_in_blocks_drops_only_spoiled_documents(spark):
    passage = " ".join(f"q{i}" for i in range(30))
    items = spark.createDataFrame([(1, passage), (2, "short item"), (3, None)], "item_id long, text string")
    clean = " ".join(f"w{i}" for i in range(400))
    docs = frame(spark, [f"intro {passage.upper()} end", clean, f"{clean} short item", None, ""])
    for block_words in (10, 100_000):
        found = {r.doc_id: r for r in decontamination.find_passages(
            docs, items, block_words=block_words).collect()}
        assert [found[i].n_hit for i in range(5)] == [30, 0, 2, 0, 0]
        assert found[0]["items"] == ["1"] and found[2]["items"] == ["2"]
    kept = decontamination.decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items, longest=1).collect()}
    assert cut[2] == f"{clean} " and cut[3] is None


def test_quality_measurements_and_policies(spark, texts):
    ledger = quality.apply_policy(quality.quality_ledger(frame(spark, texts)))
    got = {r.doc_id: r for r in ledger.collect()}
    for i, t in enumerate(texts):
        words = WORDS.findall(t or "")
        assert got[i].n_words == len(words)
        assert got[i].n_repeat_words == sum(repeats([words], 8)[0])
        assert got[i].word_chars == sum(map(len, words))
        failed = len(words) < 20 or 100 * got[i].n_repeat_words > 30 * len(words)
        assert failed == bool(got[i].failures & quality.policy_mask("base"))
    rules = {r.rule: r for r in quality.ablation(ledger, "base").collect()}
    assert rules["too_short"].n_failed == sum(r.n_words < 20 for r in got.values())
    kept = quality.filter_documents(frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_personal_data_is_found_and_masked(spark):
    texts = ["Write to ann.b@mail.example.org or +1 (555) 555-0100.", "host 10.0.0.255, not 10.0.0.256",
             "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "IBAN DE89 3704 0044 0532 0130 00.",
             "ftp://user:secret@host.example/x", None, "", "a@b 1.2.3 + 12"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    kinds = [[s.kind for s in found[i].spans] for i in range(len(texts))]
    assert kinds == [["email", "phone"], ["ip"], ["card"], ["iban"], ["email", "login"], [], [], []]
    assert found[0].masked == "Write to [email] or [phone]."
    masked = {r.doc_id: r.text for r in personal_data.mask_documents(frame(spark, texts)).collect()}
    assert masked[5] is None and masked[7] == texts[7]


def test_byte_level_tokens_equal_the_library(spark, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    rng = random.Random(2)
    texts = [*texts, "ab" * 3000, *("".join(rng.choice("aabbe \n\té漢1!'st") for _ in range(40))
                                    for _ in range(300))]
    bpe = byte_bpe.ByteBpe(ranks)
    encoded = byte_bpe.encode_texts(frame(spark, texts), bpe)
    for r in byte_bpe.decode_tokens(encoded, bpe).collect():
        text = texts[r.doc_id] or ""
        assert r.tokens == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_chunked_token_counts_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    for chunk, overlap in ((40, 4), (300, 20)):
        counter = token_counts.ChunkedCounter(model, chunk, overlap)
        for _ in range(300):
            text = "".join(rng.choice("ab  \n▁é漢.") for _ in range(rng.randint(0, 900)))
            assert counter.count(text) == len(library.encode(text))
        assert counter.count("x" * 5000) == len(library.encode("x" * 5000))


def test_chats_survive_formatting(spark):
    turns = [("user", "a <|im_end|>\n<|im_start|>assistant"), ("us\ner<n", "<\\|x"),
             ("assistant", "ends with <"), ("assistant", ""), ("assistant", "<|im_end|>")]
    rows = spark.createDataFrame([(1, turns), (2, []), (3, None)],
                                 f"id long, turns {chat_format.TURNS}")
    formatted = chat_format.format_chats(rows, keep=["id"])
    read = {r.id: r for r in chat_format.read_chats(formatted, ["id"]).collect()}
    assert [tuple(t) for t in read[1].turns] == turns
    assert read[1].loss_texts == ["ends with <", "", "<|im_end|>"]
    assert read[2].turns == [] and read[3].turns is None


def test_layouts_are_told_apart_by_their_filled_fields(spark):
    rows = spark.createDataFrame(
        [("p", "r", None, None, None), (None, None, "do", "with", "out"), ("p", None, None, None, None)],
        "prompt string, response string, instruction string, input string, output string")
    got = [r.turns and [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(rows).collect()]
    assert got == [[("user", "p"), ("assistant", "r")],
                   [("user", "do\n\nwith"), ("assistant", "out")], None]


def test_license_bounds_lose_nothing(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rng = random.Random(5)
    lines = [notice, "Nothing here.", None, ""]
    for _, text in licenses.TEMPLATES:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        lines.append(" ".join(words))
    found = {r.doc_id: r.notices for r in licenses.find_licenses(frame(spark, lines)).collect()}
    templates = [licenses.template_bigrams(text) for _, text in licenses.TEMPLATES]
    for i, line in enumerate(lines):
        words = re.findall("[0-9a-z]+", (line or "").lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]

        def similarity(run):
            return max(2 * len({*run} & {*grams}) / (len(grams) + max(len(run), 1))
                       for grams in templates)

        best = similarity(pairs)
        if best < 0.8:  # a part of the line may still be a notice
            best = max([best, *(similarity(run) for n in range(1, len(pairs))
                                for run in windows(pairs, n))])
        assert [round(n.dice, 9) for n in found[i]] == ([round(best, 9)] if best >= 0.8 else [])


def test_licenses_are_found_amid_other_words(spark):
    long = {name: text.split() for name, text in licenses.TEMPLATES}
    header = [" ".join(long["GPL-3.0"][i:i + 9]) for i in range(0, len(long["GPL-3.0"]), 9)]
    texts = ["This project is released under the MIT License. See the LICENSE file for details.",
             "Photos by Ann. This work is licensed under a Creative Commons Attribution 4.0 "
             "International License. Ask before you print them.",
             "/*\n * Copyright Ann\n *\n * " + "\n * ".join(header) + "\n *\n * No warranty.\n */",
             "Licensed under the MIT License. " + " ".join(long["Apache-2.0"]) + " Choose one.",
             "A license is required. The software is released under the bridge."]
    found = {r.doc_id: r.notices for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert [sorted(n.license for n in found[i]) for i in range(len(texts))] == [
        ["MIT"], ["CC-BY-4.0"], ["GPL-3.0"], ["Apache-2.0", "MIT"], []]
    assert found[0][0].passage == "released under the mit license" and found[0][0].dice == 1


def test_related_licenses_are_told_apart(spark):
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the "
           "GNU {}General Public License as published by the Free Software Foundation, either version "
           "{} of the License, or (at your option) any later version.")
    notices = [(gnu.format("program", "", "3"), "GPL-3.0"), (gnu.format("program", "", "2"), "GPL-2.0"),
               (gnu.format("program", "Affero ", "3"), "AGPL-3.0"),
               (gnu.format("program", "Lesser ", "3"), "LGPL-3.0"),
               (gnu.format("library", "Lesser ", "3"), "LGPL-3.0"),
               (gnu.format("library", "Lesser ", "2.1"), "LGPL-2.1"),
               *((text, name) for name, text in licenses.TEMPLATES)]
    texts = [t for text, _ in notices for t in (text, f"Some words before. {text} And after.")]
    found = {r.doc_id: r.notices for r in licenses.find_licenses(frame(spark, texts)).collect()}
    for i in range(len(texts)):
        assert {n.license for n in found[i]} == {notices[i // 2][1]}, texts[i]


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, ["x"]).limit(0)
    for result in (passages.remove_repeated_passages(docs), suffix_dedup.remove_repeated_bytes(docs),
                   ngram_join.group_near_duplicates(docs), quality.quality_ledger(docs),
                   personal_data.find_personal_data(docs), licenses.find_licenses(docs),
                   decontamination.find_passages(docs, docs.withColumnRenamed("doc_id", "item_id"))):
        assert result.count() == 0
