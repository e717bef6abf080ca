"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Two fingerprints of 64 bits that differ in at most k bits agree on one of k + 1
blocks of bits, so fingerprints are dealt out by the value of each block. What
meets there forms a binary trie, which is joined with itself: pairs of nodes go
down together, their differing bits add up, and a pair is dropped once it is
beyond k. Only different fingerprints are joined, and each place returns a
spanning forest of its links instead of all pairs, so large groups of copies
stay small. Connected components then span all places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.frames import map_batches, stored

HASH_SEED = 42
# Fingerprints compared in one place; more that share a block's value are split
# into parts, and each pair of parts is compared in a place of its own.
PLACE_ROWS = 200_000
# Rows of whole places that a task compares at once.
PIECE_ROWS = 200_000
# Node pairs that go down the trie at once.
NODE_PAIRS = 1 << 20
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str | bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as an unsigned number.

    Words stand between ASCII white space, with A-Z lower-cased. A bit is set if it
    is in over half of the shingles' XXH64 values, repeats included. A text with
    fewer words is one shingle; one without words gives 0.
    """
    raw = text.encode() if isinstance(text, str) else text or b""
    words = raw.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) with the fingerprint as a signed long."""

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(batch.num_rows, dtype=np.uint64)
        texts = batch.column(1)
        for i in range(batch.num_rows):
            bits[i] = fingerprint(texts[i].as_py(), shingle_words)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return map_batches(documents.select("doc_id", "text"), change, "doc_id bigint, bits bigint")


def _merge(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups of linked rows; a row's label is its group's first row."""
    while len(one):
        a, b = labels[one], labels[other]
        apart = a != b
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def trie_groups(bits: np.ndarray, starts: np.ndarray, ends: np.ndarray, most_bits: int) -> np.ndarray:
    """Group label of each fingerprint, where chains of at most ``most_bits`` differences link.

    ``bits`` is sorted within each range from ``starts`` to ``ends``; only
    fingerprints of one range are compared. A trie node is a run of such a range.
    """
    labels = np.arange(len(bits))
    ones = np.zeros((64, len(bits) + 1), dtype=np.int32)
    for level in range(64):
        np.cumsum((bits >> np.uint64(63 - level)) & np.uint64(1), out=ones[level, 1:])
    several = ends - starts > 1
    first = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, several]
    waiting = [(0, first)]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > NODE_PAIRS:
            waiting += [(level, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        one, other = pairs[0][leaves], pairs[2][leaves]
        near = np.bitwise_count(bits[one] ^ bits[other]) <= most_bits
        _merge(labels, one[near], other[near])
        pairs = pairs[:, ~leaves]
        if level == 64 or not pairs.shape[1]:
            continue
        low, high, low2, high2, apart = pairs
        middle = high - (ones[level][high] - ones[level][low])
        middle2 = high2 - (ones[level][high2] - ones[level][low2])
        itself = low == low2
        below = np.concatenate(
            [
                np.stack([low, middle, low2, middle2, apart]),
                np.stack([middle, high, middle2, high2, apart]),
                np.stack([low, middle, middle2, high2, apart + 1]),
                np.stack([middle, high, low2, middle2, apart + 1])[:, ~itself],
            ],
            axis=1,
        )
        filled = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= most_bits)
        alone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        waiting.append((level + 1, below[:, filled & ~alone]))
    return labels


def _whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by place, in pieces of about ``PIECE_ROWS`` that cut no place."""
    waiting: list[list[np.ndarray]] = []
    rows = 0
    for batch in batches:
        waiting.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows += batch.num_rows
        if rows >= PIECE_ROWS and waiting[0][0][0] != waiting[-1][0][-1]:
            columns = [np.concatenate(parts) for parts in zip(*waiting, strict=True)]
            cut = np.searchsorted(columns[0], columns[0][-1])
            yield [column[:cut] for column in columns]
            waiting, rows = [[column[cut:] for column in columns]], len(columns[0]) - cut
    if rows:
        yield [np.concatenate(parts) for parts in zip(*waiting, strict=True)]


def _place_links(most_bits: int):
    """Links of the fingerprints (place, bits, doc_id) of one partition, which is sorted by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, bits, docs in _whole_places(batch for batch in batches if batch.num_rows):
            bits = bits.view(np.uint64)
            order = np.lexsort((bits, place))
            place, bits, docs = place[order], bits[order], docs[order]
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            labels = trie_groups(bits, starts, np.r_[starts[1:], len(place)], most_bits)
            least = docs.copy()
            np.minimum.at(least, labels, docs)
            roots = least[labels]
            linked = docs != roots
            yield pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(roots[linked])], ["node", "root"])

    return run


def _places(distinct: DataFrame, most_bits: int, place_rows: int) -> DataFrame:
    """(place, bits, doc_id): each fingerprint at every place where a near one may be."""
    edges = [64 * i // (most_bits + 1) for i in range(most_bits + 2)]
    blocks = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1)))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    dealt = distinct.select(F.explode(F.array(*blocks)).alias("block"), "bits", "doc_id")
    full = dealt.groupBy("block").count().where(F.col("count") > place_rows)
    parts = full.select("block", F.ceil(F.col("count") / place_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda x: F.xxhash64(F.col("block"), F.least(x, own), F.greatest(x, own)),
    )
    split = dealt.join(parts, "block", "left")
    places = F.when(F.col("parts").isNull(), F.array("block")).otherwise(partners)
    return split.select(F.explode(places).alias("place"), "bits", "doc_id")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, most_bits: int = 4, place_rows: int = PLACE_ROWS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document with an id.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits, and ``component_id`` is the smallest doc_id that links reach. Texts
    without words, null ones included, have fingerprint 0 and are linked like any
    other. Rows without a doc_id are left out.
    """
    prints = stored(fingerprints(documents.where(F.col("doc_id").isNotNull()), shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    places = _places(distinct, most_bits, place_rows).repartition("place").sortWithinPartitions("place")
    links = places.mapInArrow(_place_links(most_bits), "node bigint, root bigint")
    groups = components(links).withColumnRenamed("node", "doc_id")
    classes = distinct.join(groups, "doc_id", "left").select("bits", F.coalesce("root", "doc_id").alias("component_id"))
    return prints.join(stored(classes, "fingerprint-groups"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
