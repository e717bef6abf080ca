"""Rows that repeat an id or each other, and texts that make slow patterns give up."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from tillroll.llm import jobs, simhash, substrings, token_counts


def _prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(10_000)}" for _ in range(n))


def test_token_counts_of_long_white_space(spark):
    rows = [(1, " " * 2_000_000, [(5, 3, "x")]), (2, "a" + "\n" * 1_000_000, None), (3, "b" * 300_000, None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    got = token_counts.count_edited(documents, jobs.vocabulary_file("byte_bpe_50k.tiktoken")).collect()
    assert all(r["n_tokens"] > 0 and r["n_tokens_edited"] > 0 for r in got)


def test_passages_of_an_id_in_several_rows(spark):
    text, other = _prose(1, 80), _prose(2, 70)
    rows = [(1, text), (2, text), (2, "few words"), (2, other), (3, other), (3, text + " more"), (4, "few words")]
    got = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in got) == [
        (1, 80, 0), (2, 2, 0), (2, 70, 0), (2, 80, 80), (3, 70, 70), (3, 81, 80), (4, 2, 0)
    ]


def test_near_copies_with_repeated_rows_and_ids(spark):
    one, two, three = _prose(3, 60), _prose(4, 60), _prose(5, 60)
    rows = [(1, one), (1, one), (2, one), (3, two), (3, three), (4, two), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in kept) == sorted([(0, one), (1, one), (3, two), (3, three), (4, two)])


def test_places_are_compared_in_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(simhash, "PIECE_ROWS", 10)
    place = np.sort(np.random.default_rng(6).integers(0, 9, 200))
    batches = [pa.record_batch([pa.array(place[i : i + 7]), pa.array(np.arange(i, min(i + 7, 200)))], ["place", "row"]) for i in range(0, 200, 7)]
    pieces = list(simhash._whole_places(iter(batches)))
    assert np.concatenate([rows for _, rows in pieces]).tolist() == list(range(200))
    assert len(pieces) > 5 and all(a[0][-1] != b[0][0] for a, b in zip(pieces, pieces[1:], strict=False))
