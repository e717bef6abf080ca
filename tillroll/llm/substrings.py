"""Remove word passages that an earlier document already has.

A passage counts as repeated if a window of 50 consecutive words also stands in a
document with a smaller id. Hashing every window of every text would move the
whole corpus several times, so only anchors are hashed at first: runs of 20 words
at the positions of a difference cover modulo 31. For any two positions there is
a shift below 31 that brings both onto the cover, so two equal windows always
share an anchor at the same offset. Around the shared anchors, and only there,
whole windows are then hashed and compared.

A document's full word sequence counts as one more anchor and window. A copy of
an earlier document is thereby settled with one row instead of all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, with_columns
from tillroll.llm.words import ASCII_SPACE, Words, alphabet, slices, split_words, text_buffers

LETTERS = alphabet(ASCII_SPACE, lower=False)
WINDOW_WORDS = 50
PERIOD = 31
# A perfect difference set: each shift modulo 31 is a difference of two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_WHOLE_TEXT = np.uint64(0xA0761D6478BD642F)


def _whole_texts(words: Words, texts: np.ndarray) -> np.ndarray:
    """Hashes of the full word sequences of some texts, apart from those of windows."""
    return words.window_hashes(words.counts()[texts], words.firsts[texts]) ^ _WHOLE_TEXT


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the different anchors of texts that have a whole window."""
    text = words.text_of_word()
    place = np.arange(len(text)) - words.firsts[text]
    ends = words.firsts[text + 1]
    long_enough = words.counts()[text] >= WINDOW_WORDS
    at = np.flatnonzero(_ON_COVER[place % PERIOD] & long_enough & (np.arange(len(text)) + ANCHOR_WORDS <= ends))
    return _different(text[at], words.window_hashes(ANCHOR_WORDS, at))


def _different(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _near_anchors(words: Words, text: int, shared: np.ndarray) -> np.ndarray:
    """Starts of the windows of a text that hold one of the shared anchors."""
    first, last = words.firsts[text], words.firsts[text + 1]
    if last - first < WINDOW_WORDS:
        return np.zeros(0, dtype=np.int64)
    places = np.arange(last - first - ANCHOR_WORDS + 1)
    places = places[_ON_COVER[places % PERIOD]]
    places = places[np.isin(words.window_hashes(ANCHOR_WORDS, first + places), shared)]
    windows = last - first - WINDOW_WORDS + 1
    change = np.zeros(windows + 1, dtype=np.int64)
    np.add.at(change, np.maximum(places - (WINDOW_WORDS - ANCHOR_WORDS), 0), 1)
    np.add.at(change, np.minimum(places + 1, windows), -1)
    return first + np.flatnonzero(np.cumsum(change)[:windows] > 0)


def _emit_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids = batch.column(0)
    data, offsets = text_buffers(batch.column(1))
    for start, stop in slices(offsets):
        words = split_words(data, offsets[start : stop + 1], LETTERS)
        text, hashes = _anchors(words)
        long_texts = np.flatnonzero(words.counts() >= WINDOW_WORDS)
        whole = np.zeros(len(text) + len(long_texts), dtype=bool)
        whole[len(text) :] = True
        rows = np.concatenate([text, long_texts]) + start
        hashes = np.concatenate([hashes, _whole_texts(words, long_texts)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), ids.take(pa.array(rows)), pa.array(whole)], ["hash", "doc_id", "whole"]
        )


def _emit_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    at = batch.schema.get_field_index
    ids = batch.column(at("doc_id"))
    shared, earlier = batch.column(at("shared_anchors")), batch.column(at("earlier_texts"))
    data, offsets = text_buffers(batch.column(at("text")))
    rows, out = [], []
    for row in range(batch.num_rows):
        words = split_words(data, offsets[row : row + 2], LETTERS)
        anchors = shared[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
        whole = _whole_texts(words, np.array([0]))
        found = [whole[np.isin(whole, anchors)]]
        if not np.isin(whole, earlier[row].values.to_numpy(zero_copy_only=False).view(np.uint64))[0]:
            found.append(np.unique(words.window_hashes(WINDOW_WORDS, _near_anchors(words, 0, anchors))))
        out.append(np.concatenate(found))
        rows.append(np.full(len(out[-1]), row))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(out).view(np.int64)), ids.take(pa.array(np.concatenate(rows)))], ["hash", "doc_id"]
    )


def _covered(words: Words, repeated: np.ndarray) -> np.ndarray:
    """Which words of a single text lie in a window that an earlier document has."""
    count = len(words.hashes)
    if np.isin(_whole_texts(words, np.array([0])), repeated)[0]:
        return np.ones(count, dtype=bool)
    starts = np.flatnonzero(np.isin(words.window_hashes(WINDOW_WORDS, np.arange(count - WINDOW_WORDS + 1)), repeated))
    change = np.zeros(count + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + WINDOW_WORDS] -= 1
    return np.cumsum(change)[:count] > 0


def _without_repeats(keep_layout: bool):
    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = batch.schema.get_field_index
        repeated = batch.column(at("repeated_windows"))
        texts = batch.column(at("text"))
        data, offsets = text_buffers(texts)
        kept, counts, removed = [], [], []
        for row in range(batch.num_rows):
            raw = data[offsets[row] : offsets[row + 1]].tobytes()
            parts = raw.split()
            gone = 0
            if repeated[row].is_valid:
                words = split_words(data, offsets[row : row + 2], LETTERS)
                hashes = repeated[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
                covered = _covered(words, hashes)
                gone = int(covered.sum())
            if gone:
                kept.append(b" ".join(compress(parts, (~covered).tolist())))
            elif keep_layout:
                kept.append(raw if texts[row].is_valid else None)
            else:
                kept.append(b" ".join(parts))
            counts.append(len(parts))
            removed.append(gone)
        columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        }
        del columns["repeated_windows"]
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return change


def remove_repeated_passages(documents: DataFrame, keep_layout: bool = True) -> DataFrame:
    """``documents`` without the words that windows of earlier documents cover.

    Adds ``n_words`` and ``n_removed``; columns of these names are replaced. Words
    stand between ASCII white space. A text that lost words has the others joined by
    one space; ``keep_layout`` leaves all other texts as they are, otherwise they
    are joined the same way and a null text becomes empty. Windows are judged on the
    input. Rows without a doc_id are kept whole and are no earlier document to any
    other; rows that repeat an id count as one document.
    """
    documents = documents.drop("n_words", "n_removed", "shared_anchors", "earlier_texts", "repeated_windows")
    # The same rows and columns enter both joins below, so Spark moves the texts once.
    known = documents.where(F.col("doc_id").isNotNull())

    anchors = map_batches(known.select("doc_id", "text"), _emit_anchors, "hash bigint, doc_id bigint, whole boolean")
    shared = _held_by_several(anchors)
    marks = (
        anchors.join(shared, "hash")
        .groupBy("doc_id")
        .agg(
            F.collect_list("hash").alias("shared_anchors"),
            F.collect_list(F.when(F.col("whole") & (F.col("first_doc") < F.col("doc_id")), F.col("hash"))).alias("earlier_texts"),
        )
    )
    windows = map_batches(known.join(marks, "doc_id"), _emit_windows, "hash bigint, doc_id bigint")
    repeated = (
        windows.join(_held_by_several(windows), "hash")
        .where(F.col("first_doc") < F.col("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias("repeated_windows"))
    )
    schema = with_columns(documents, "n_words bigint, n_removed bigint")
    nameless = documents.where(F.col("doc_id").isNull()).withColumn("repeated_windows", F.lit(None).cast("array<bigint>"))
    every = known.join(repeated, "doc_id", "left").select(*documents.columns, "repeated_windows").unionByName(nameless)
    return map_batches(every, _without_repeats(keep_layout), schema)


def _held_by_several(hashes: DataFrame) -> DataFrame:
    """(hash, first_doc) of the hashes that stand in several rows, mostly of several documents.

    Rebalanced, so that the join that follows deals out both sides anew and can
    split a hash that very many documents share.
    """
    return (
        hashes.groupBy("hash")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
        .select("hash", "first_doc")
        .hint("rebalance")
    )
