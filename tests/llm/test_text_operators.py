"""The text operators against brute force, exact round trips and held-out labels, on small and odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import bpe, decontamination, jobs, language, licenses, quality, simhash, substrings
from tillroll.llm.components import components
from tillroll.llm.frames import table
from tillroll.llm.words import ASCII_SPACE, alphabet, split_words, text_buffers

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _documents(spark, texts, extra=""):
    """Made-up documents; ``extra`` adds columns whose names clash with those of operators."""
    frame = spark.createDataFrame(list(texts), "doc_id bigint, text string")
    for name in extra.split():
        frame = frame.withColumn(name, F.lit("mine"))
    return frame


@pytest.fixture(scope="module")
def prose():
    """Made-up texts: random prose, copies, near copies, odd and empty ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 260))) for _ in range(120)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    for i in range(0, 120, 7):
        words = texts[i].split(" ")
        words[len(words) // 2 : len(words) // 2] = [passage]
        texts[i] = "\n".join(words)
    for i in range(3, 40, 9):
        words = texts[i].split(" ")
        words[0] = "changed"
        texts += [texts[i], " ".join(words)]
    texts += ["", None, " \t\n", "one", "One", "for " * 300, "é" * 3000, passage, passage + " ", "a\x1cb\x85c d"]
    return list(enumerate(texts, start=10))


def test_words_of_an_arrow_column():
    texts = ["a bc", None, "", "  d\n", "bc"]
    words = split_words(*text_buffers(pa.array(texts)), alphabet(ASCII_SPACE, lower=False))
    assert words.counts().tolist() == [2, 0, 0, 1, 1]
    assert words.hashes[1] == words.hashes[3] != words.hashes[0]
    assert words.window_starts(2).tolist() == [0]


def test_repeated_passages_match_brute_force(spark, prose):
    first, words = {}, {}
    for doc_id, text in prose:
        own = words[doc_id] = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i : i + 50]), doc_id)
    expected = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        expected[doc_id] = (len(own), len(gone), kept)
    frame = _documents(spark, prose, "n_words source")
    got = substrings.remove_repeated_passages(frame, keep_layout=False).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == expected
    assert sum(gone > 0 for _, gone, _ in expected.values()) > 10
    assert {r["source"] for r in got} == {"mine"}


def test_repeated_passages_keep_the_layout_and_nameless_rows(spark):
    passage = " ".join(map(str, range(50)))
    rows = [(1, passage), (2, f"x  y\n{passage} z"), (None, passage), (3, " kept\n as is "), (4, None)]
    got = substrings.remove_repeated_passages(_documents(spark, rows)).collect()
    assert {(r["doc_id"], r["text"]) for r in got} == {(1, passage), (2, "x y z"), (None, passage), (3, " kept\n as is "), (4, None)}


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("place_rows", [simhash.PLACE_ROWS, 3])
def test_near_duplicate_groups_match_brute_force(spark, prose, place_rows):
    prints = {doc_id: _plain_fingerprint(text) for doc_id, text in prose}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = simhash.near_duplicate_groups(_documents(spark, prose, "component_id"), 4, 4, place_rows).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", root[i]) for i in prints
    }


def test_trie_groups_match_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64)
    bits = np.unique(centres[rng.integers(0, 6, 300)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    got = simhash.trie_groups(bits, np.array([0]), np.array([len(bits)]), 4)
    expected = np.arange(len(bits))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    for _ in bits:
        expected = np.array([expected[row].min() for row in near])
    assert got.tolist() == expected.tolist()


def test_components_of_chains_and_stars(spark):
    edges = [(i + 1, i) for i in range(20)] + [(100, 90), (95, 100), (7, 7), (100, 90)]
    got = components(spark.createDataFrame(edges, "node bigint, root bigint")).collect()
    assert {(r["node"], r["root"]) for r in got} == {(i, 0) for i in range(1, 21)} | {(95, 90), (100, 90)}


def test_languages_are_recognised_in_held_out_texts(spark, data_root):
    predicted = jobs.predicted_languages(spark, f"{data_root}/sf0.01")
    truth = table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    held_out = predicted.where("held_out").join(truth.where("lang IS NOT NULL"), "doc_id")
    right, total = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200
    assert right > 0.98


def test_languages_of_odd_texts(spark):
    rows = [("aaa bbb", "x", 1), ("ccc ddd", "y", 2), (None, "x", 3), ("zzz", None, 4)]
    model = language.fit(spark.createDataFrame(rows, "text string, language string, key bigint"))
    texts = _documents(spark, [(1, "ab ba"), (2, "DC"), (3, None), (4, ""), (5, "12 + 3 = \n")], "score")
    got = {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in language.predict(texts, model).collect()}
    assert got == {1: ("x", True), 2: ("y", True), 3: ("und", False), 4: ("und", False), 5: ("und", False)}
    empty = language.fit(spark.createDataFrame([], "text string, language string, key bigint"))
    assert {r["lang_pred"] for r in language.predict(texts, empty).collect()} == {"und"}


ITEMS = [
    (1, "Which river runs through the old town of Brenn and its harbour? The slow green Ossel."),
    (2, "Name the seven metals that were known to ancient smiths across the inland sea. Gold silver copper tin iron lead mercury."),
    (3, None),
    (4, ""),
]


def test_benchmark_items_are_found_in_passages(spark):
    filler = " ".join(f"word{i}" for i in range(400))
    rows = [
        (1, f"{filler} {ITEMS[0][1].upper()} {filler}"),
        (2, ITEMS[0][1].split("?")[0]),
        (3, f"{ITEMS[1][1]} {ITEMS[0][1]}"),
        (4, filler),
        (5, None),
        (6, "the of and " * 50),
    ]
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    documents = _documents(spark, rows, "score")
    for limit in (decontamination.ITEMS_PER_INDEX, 1):
        got = decontamination.contaminated(documents, benchmark, items_per_index=limit).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(1, 1), (3, 1), (3, 2)]
    left = decontamination.without_contaminated(documents, benchmark)
    assert {r["doc_id"] for r in left.collect()} == {2, 4, 5, 6}
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


def test_items_with_one_changed_word_are_found(spark):
    """Wherever the word is, in a short answer too; the item is made up for the test."""
    words = [f"term{i}" for i in range(40)]
    item = " ".join(words) + "? Yes."
    rows = [(i, item.replace(word, "changed", 1)) for i, word in enumerate(["term5", "term20", "term39", "Yes"])]
    rows.append((9, " ".join(words[:30])))
    benchmark = spark.createDataFrame([(1, item), (2, "Another item. No.")], "item_id bigint, text string")
    got = decontamination.contaminated(_documents(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 1), (1, 1), (2, 1), (3, 1)]


def test_results_do_not_depend_on_how_the_benchmark_is_split(spark):
    """Made-up items with words in common, each edited in a few places."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(80)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 30))) + "? Yes it is.") for i in range(30)]
    rows = [(i, text.replace(rng.choice(text.split()), "other").replace(text.split()[3], "changed")) for i, text in items]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = [decontamination.contaminated(_documents(spark, rows), benchmark, items_per_index=n).collect() for n in (50_000, 8)]
    one, split = ({(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in rows} for rows in found)
    assert one == split and 0 < len(one) and min(one.values()) < 1


def test_short_items_do_not_match_by_chance(spark):
    """Made-up items; a short answer counts only after its question."""
    items = [(1, "Paris."), (2, "Why? No."), (3, "Where does the long night train end? Rome."), (4, "What is it? The old red mill near town.")]
    rows = [
        (1, "They met in Paris, and no one knows why it rained."),
        (2, "Where does the long night train end? The answer is Rome, as all know."),
        (3, "Rome is far. " + "filler " * 30 + "Where does the long night train end?"),
        (4, "What is it " + "filler " * 30 + "the old red mill near town"),
        (5, "so what is it? The old red mill near town!"),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contaminated(_documents(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(2, 3), (5, 4)]


def test_wand_finds_what_scoring_every_item_finds():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 12)))) for i in range(90)]
    index = decontamination.ItemIndex(items)
    for _ in range(60):
        query = sorted(rng.sample(range(len(index.vocabulary)), 20))
        scores = np.zeros(len(items))
        for term in query:
            scores[index.postings[term].items] += index.postings[term].weights
        expected = {i for i, score in enumerate(scores) if score >= 0.5}
        assert {i for i, _ in index.search(query, 0.5)} == expected


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary_file(jobs.WORD_VOCABULARY)


def test_encoding_equals_the_tokenizers_library(spark, vocabulary, data_root):
    from tokenizers import Tokenizer

    known, own = Tokenizer.from_file(vocabulary), bpe.WordBpe.load(vocabulary)
    rng = random.Random(2)
    # Made-up texts of letters, marks, control characters and the vocabulary's special tokens.
    pool = [chr(c) for c in range(0x300)] + list("ΣİẞéÅﬁ中😀 　​́") + ["<|endoftext|>", "the", "'s", "aaaa"]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(1500)] + ["a" * 5000]
    documents = table(spark, f"{data_root}/sf0.001", "documents").where("text IS NOT NULL")
    texts += [r["text"] for r in documents.select("text").collect()]
    for text, expected in zip(texts, known.encode_batch(texts, add_special_tokens=False), strict=True):
        tokens = own.encode(text)
        assert tokens.tolist() == expected.ids
        assert own.decode(tokens) == known.decode(expected.ids, skip_special_tokens=False)


def test_encoded_frames_keep_their_rows(spark, vocabulary):
    got = bpe.encode_texts(_documents(spark, [(1, "hello"), (2, None), (3, "")], "token_ids"), vocabulary).collect()
    assert [len(r["token_ids"]) for r in sorted(got)] == [1, 0, 0]


def test_licences_of_lines_and_phrases(spark):
    rows = [
        (1, "Some text.\nReleased UNDER the MIT-License. More, under the mit license"),
        (2, "Apache\nLicense, version 2"),
        (3, "This work is licensed under GNU General Public License version 3"),
        (4, None),
        (5, "the license of the work is general and public"),
    ]
    got = {r["doc_id"]: r for r in licenses.license_labels(_documents(spark, rows, "labels")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 3, 8, "mit")
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["base_labels"]) == (1, 0, "apache-2")
    assert (got[3]["n_base"], got[3]["first_word"], got[3]["base_labels"], got[3]["labels"]) == (0, None, "", "gpl-3")
    assert (got[4]["n_words"], got[4]["labels"], got[4]["score"]) == (0, "", 0.0)
    assert got[5]["labels"] == ""


def test_notices_wrapped_over_lines(spark):
    rows = [
        (1, "Redistribution and use in source and binary forms, with or without\n"
            "modification, are permitted provided that the following conditions are met:"),
        (2, " * This program is free software; you can redistribute it and/or modify\n"
            " * it under the terms of the GNU General Public License as published by\n"),
        (3, "Redistribution and use in source and binary forms,"),
        (4, "with or without modification, are permitted"),
    ]
    got = {r["doc_id"]: r for r in licenses.license_labels(_documents(spark, rows)).collect()}
    assert {i: (r["labels"], r["score"]) for i, r in got.items()} == {1: ("bsd", 1.0), 2: ("gpl", 1.0), 3: ("", 0.0), 4: ("", 0.0)}


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-SA 4.0.", "cc-by-sa"),
        ("Licensed under CC BY 4.0.", "cc-by"),
        ("// SPDX-License-Identifier: MIT", "mit"),
        ("# SPDX-License-Identifier: Apache-2.0", "apache-2"),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "gpl-2"),
        ("Licensed under the GPLv2", "gpl-2"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", "mpl-2"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted", "isc"),
        ("you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense version 2.1", "lgpl"),
        ("Released under the BSD License.", "bsd"),
        ("Licensed under the Mozilla Public License, Version 2.0", "mpl-2"),
        ("This work is licensed under the GNU General Public License, version 2.", "gpl-2"),
        ("This work is licensed under the GNU General Public License v3.0", "gpl-3"),
        ("This work is licensed under the GNU General Public License, version 2 or 3.", "gpl-2,gpl-3"),
        ("This work is licensed under the GNU General Public License, version 2.\nIts images: CC BY-SA 3.0", "cc-by-sa,gpl-2"),
        ("You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"),
        ("Licensed under the Apache 2.0 License", "apache-2"),
        ("Licensed under the Apache License, Version 1.1", ""),
        ("Released under the BSD License. MIT is a university.", "bsd"),
        ("Released under the MIT.", "mit"),
        ("Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ],
)
def test_notices_that_differ_in_telling_words(text, labels):
    terms = licenses._Terms([text for _, text, *_ in licenses.NOTICES])
    notices = licenses._Notices(licenses.NOTICES, terms, np.zeros(len(terms.hashes)), licenses.CONTAINMENT)
    words = split_words(*text_buffers(pa.array([text])), licenses.LETTERS)
    found = set(terms.find(words.hashes).tolist()) - {len(terms.hashes)}
    got = notices.matches(found, lambda: licenses._text(words, 0, len(words.starts)))
    assert ",".join(sorted({label for label, _ in got})) == labels


def test_the_prefix_filter_loses_no_notice():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    notices = [(str(i), " ".join(rng.sample(words, rng.randint(2, 12)))) for i in range(40)]
    terms = licenses._Terms([text for _, text in notices])
    found = licenses._Notices(notices, terms, np.array([rng.randint(0, 5) for _ in terms.hashes]), 0.8)
    for _ in range(200):
        line = set(rng.sample(range(len(terms.hashes)), rng.randint(1, 25)))
        sets = {label: set(terms.of(text)) for label, text in notices}
        expected = {label for label, own in sets.items() if len(own & line) / len(own) >= 0.8}
        assert {label for label, _ in found.matches(line)} == expected


def test_quality_agrees_with_held_back_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = jobs.text_quality(spark, folder).join(labels, "doc_id").groupBy("label").agg(F.avg(F.col("keep").cast("int")))
    kept = dict(tuple(r) for r in rows.collect())
    assert kept[1] > 0.99
    assert kept[0] < 0.1


def test_quality_of_odd_texts(spark):
    documents = _documents(spark, [(1, None), (2, ""), (3, "word")], "quality")
    got = quality.score(documents, quality.fit(documents)).collect()
    assert {r["doc_id"]: r["quality"] for r in got if r["doc_id"] < 3} == {1: 0.0, 2: 0.0}
    assert quality.fit(documents.limit(0)).any() == np.False_


def test_pipeline_stages_keep_clean_documents(spark, prose, tmp_path):
    """Made-up documents go through all stages; copies, numbers and benchmark items do not come out."""
    rows = [(i, text, "en", "s", len(text or "")) for i, text in prose[:60]]
    rows += [(900, rows[1][1], "en", "s", 1), (901, "1 2 3", None, None, None), (902, ITEMS[0][1], "en", "s", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {900, 901, 902} & got.keys()
    assert len(got) > 50
    own = bpe.WordBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))
    assert all(r["token_ids"] == own.encode(r["text"]).tolist() for r in got.values())


def test_operators_accept_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert substrings.remove_repeated_passages(documents).count() == 0
    assert simhash.near_duplicate_groups(documents).count() == 0
    assert decontamination.without_contaminated(documents, benchmark).count() == 0
    assert licenses.license_labels(documents).count() == 0
