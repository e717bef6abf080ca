"""Find training documents that contain benchmark items.

The benchmark is held as a BM25 inverted index and every passage of every
document is a query against it. An item's score is the share of its own BM25
weight whose terms the passage contains, so 1 means all of it. Block-max WAND
retrieves every item whose score reaches the threshold: postings are in item
order and in blocks with a known maximum, and an item is scored only if the
maxima of the terms that can still meet it reach the threshold. What is
retrieved is kept if the item as a whole, or both its question and its answer,
overlap the passage in their word shingles. An answer is often so short that one
changed word leaves none of its shingles; the whole item still tells such a copy.
Words as few as those stand in many texts by chance, so a short question or answer counts
only where the answer follows the question.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, stored
from tillroll.llm.words import ASCII_MARKS, Words, alphabet, slices, split_words, text_buffers

LETTERS = alphabet(ASCII_MARKS, lower=True)
SCORE = 0.7
OVERLAP = 0.8
SHINGLE_WORDS = 5
# Items one index holds; a larger benchmark takes more than one pass over the documents.
ITEMS_PER_INDEX = 50_000
# Blocks of items whose maxima are known; they grow with the benchmark.
BLOCKS = 64
# Most words between a question and its short answer.
ROOM = 16
K1, B = 1.2, 0.75
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_END = 1 << 60


def _words_of(texts: list[str]) -> Words:
    return split_words(*text_buffers(pa.array(texts, pa.large_string())), LETTERS)


def _shingles(words: Words, first: int, last: int, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Different shingles of the words from ``first`` to ``last``; fewer words are one shingle."""
    length = min(length, last - first)
    return np.unique(words.window_hashes(length, np.arange(first, last - length + 1))) if length else np.zeros(0, np.uint64)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is both."""
    sentences = [s for s in _SENTENCE_END.split(text.strip()) if s]
    return (text, text) if len(sentences) < 2 else (" ".join(sentences[:-1]), sentences[-1])


@dataclass
class Postings:
    """Items that hold a term, in order, with the term's weight in each and in each block."""

    items: list[int]
    weights: list[float]
    most: float
    blocks: dict[int, float]


@dataclass
class Benchmark:
    """Figures of a whole benchmark that the index of a part of it needs."""

    items: int
    mean_length: float
    longest: int
    holders: dict[int, int]


def item_words(items: DataFrame) -> DataFrame:
    """(part, terms, length) for ``items`` (part, text) long enough to tell: hashes of each one's different words."""

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(*text_buffers(batch.column(1)), LETTERS)
        rows = [np.unique(words.hashes[a:b]) for a, b in zip(words.firsts, words.firsts[1:], strict=False)]
        told = np.flatnonzero(words.counts() >= SHINGLE_WORDS)
        terms = pa.array([rows[row].view(np.int64) for row in told], pa.list_(pa.int64()))
        columns = [batch.column(0).take(pa.array(told)), terms, pa.array(words.counts()[told], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "terms", "length"])

    return map_batches(items.select("part", "text"), change, "part int, terms array<bigint>, length bigint")


class ItemIndex:
    """BM25 index of benchmark items (id, text) with at least ``SHINGLE_WORDS`` words."""

    def __init__(self, items: list[tuple[int, str]], benchmark: Benchmark | None = None) -> None:
        """``benchmark`` tells of the whole that ``items`` are a part of; by default they are all of it."""
        words = _words_of([text for _, text in items])
        filled = np.flatnonzero(words.counts() >= SHINGLE_WORDS)
        self.ids = [items[i][0] for i in filled]
        lengths = words.counts()[filled]
        self.block_items = max(4, -(-len(filled) // BLOCKS))
        self.vocabulary = np.unique(words.hashes)
        weights: list[dict[int, float]] = []
        terms = np.searchsorted(self.vocabulary, words.hashes)
        counted = [np.unique(terms[words.firsts[i] : words.firsts[i + 1]], return_counts=True) for i in filled]
        if benchmark is None:
            held = Counter(term for own, _ in counted for term in self.vocabulary[own].view(np.int64).tolist())
            benchmark = Benchmark(len(filled), lengths.mean() if len(filled) else 1.0, int(lengths.max(initial=1)), held)
        self.longest = benchmark.longest
        holders = np.array([benchmark.holders.get(term, 0) for term in self.vocabulary.view(np.int64).tolist()])
        rarity = np.log(1 + (benchmark.items - holders + 0.5) / (holders + 0.5))
        for (own, times), length in zip(counted, lengths, strict=True):
            weight = rarity[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / benchmark.mean_length))
            weights.append(dict(zip(own.tolist(), (weight / weight.sum()).tolist(), strict=True)))
        self.postings = [Postings([], [], 0.0, {}) for _ in self.vocabulary]
        for number, own in enumerate(weights):
            for term, weight in own.items():
                postings = self.postings[term]
                postings.items.append(number)
                postings.weights.append(weight)
                postings.most = max(postings.most, weight)
                block = number // self.block_items
                postings.blocks[block] = max(postings.blocks.get(block, 0.0), weight)
        self.block_most = np.zeros((len(self.vocabulary), BLOCKS), dtype=np.float32)
        for term, postings in enumerate(self.postings):
            self.block_most[term, list(postings.blocks)] = list(postings.blocks.values())
        parts = [(*question_and_answer(items[i][1]), items[i][1]) for i in filled]
        self.parts = []
        for side in zip(*parts, strict=True):
            told = _words_of(list(side))
            self.parts.append([_shingles(told, told.firsts[i], told.firsts[i + 1]) for i in range(len(side))])
        self.ends = [self._end_and_answer(question, answer) for question, answer, _ in parts]
        self.part_lengths = [_words_of(list(side)).counts().tolist() for side in zip(*parts, strict=True)]
        self.short = [min(lengths) < SHINGLE_WORDS for lengths in zip(*self.part_lengths, strict=True)]

    @staticmethod
    def _end_and_answer(question: str, answer: str) -> tuple[tuple[int, np.uint64], ...]:
        """Length and hash of the question's last words and of the answer's first ones."""
        out = []
        for text, at_end in ((question, True), (answer, False)):
            words = _words_of([text])
            length = min(SHINGLE_WORDS, len(words.hashes))
            place = len(words.hashes) - length if at_end else 0
            out.append((length, words.window_hashes(length, np.array([place]))[0] if length else np.uint64(0)))
        return tuple(out)

    def _in_order(self, item: int, words: Words, first: int, last: int) -> bool:
        """Whether the answer begins within ``ROOM`` words after the question ends."""
        ends = []
        for length, own in self.ends[item]:
            ends.append(np.flatnonzero(words.window_hashes(length, np.arange(first, last - length + 1)) == own))
        stops = ends[0] + self.ends[item][0][0]
        near = np.searchsorted(ends[1], stops)
        return bool((near < np.searchsorted(ends[1], stops + ROOM, side="right")).any())

    def holds(self, item: int, words: Words, first: int, last: int, least: float) -> tuple[float, float] | None:
        """Overlaps of question and answer if the passage has the item, else nothing."""
        question, answer, whole = self.overlaps(item, words, first, last)
        both = min(question, answer) >= least and (not self.short[item] or self._in_order(item, words, first, last))
        return (question, answer) if both or whole >= least else None

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """The term number of each word; one past the last for words of no item."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items whose score for these different terms is at least ``least``."""
        found = []
        # Each cursor: the item it stands at, its postings, its place in them.
        cursors = [[p.items[0], p, 0] for p in (self.postings[t] for t in terms)]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for cursor in cursors:
                bound += cursor[1].most
                if bound >= least:
                    pivot = cursor[0]
                    break
            if pivot is None:
                break
            block = pivot // self.block_items
            meeting = [c for c in cursors if c[0] <= pivot]
            if sum(c[1].blocks.get(block, 0.0) for c in meeting) < least:
                # No item before the next block, or before the next cursor, can do.
                beyond = min((c[0] for c in cursors if c[0] > pivot), default=_END)
                target = min((block + 1) * self.block_items, beyond)
            else:
                target = pivot
                if cursors[0][0] == pivot:
                    score = sum(c[1].weights[c[2]] for c in meeting)
                    if score >= least:
                        found.append((pivot, score))
                    target = pivot + 1
            for cursor in meeting:
                postings = cursor[1]
                cursor[2] = bisect_left(postings.items, target, cursor[2])
                cursor[0] = postings.items[cursor[2]] if cursor[2] < len(postings.items) else _END
            cursors = [c for c in cursors if c[0] != _END]
        return found

    def overlaps(self, item: int, words: Words, first: int, last: int) -> tuple[float, float, float]:
        """Shares of the question's, the answer's and the whole item's shingles that the passage has."""
        shares = []
        for shingles, lengths in zip(self.parts, self.part_lengths, strict=True):
            own = shingles[item]
            there = _shingles(words, first, last, min(SHINGLE_WORDS, max(lengths[item], 1)))
            shares.append(float(np.isin(own, there).mean()) if len(own) else 1.0)
        return shares[0], shares[1], shares[2]


def _passages(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last word of overlapping passages; each item fits into one as a whole."""
    counts = words.counts()
    number = np.where(counts > 0, np.maximum(-(-counts // longest) - 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    first = words.firsts[text] + place * longest
    return text, first, np.minimum(first + 2 * longest, words.firsts[text + 1])


def _matches(index: ItemIndex, words: Words, score: float, overlap: float) -> Iterator[tuple]:
    text, first, last = _passages(words, index.longest)
    sizes = last - first
    passage = np.repeat(np.arange(len(text)), sizes)
    places = np.arange(len(passage)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    terms, vocabulary = index.terms(words.hashes)[places], len(index.vocabulary)
    known = terms < vocabulary
    passage, terms = np.divmod(np.unique(passage[known] * vocabulary + terms[known]), max(vocabulary, 1))
    if not len(passage):
        return
    # Of all passages at once, those are left of which some block of items can reach the score.
    starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    bounds = np.add.reduceat(index.block_most[terms], starts, axis=0).max(axis=1)
    stops = np.r_[starts[1:], len(passage)]
    for at in np.flatnonzero(bounds >= score - 1e-4).tolist():
        i = passage[starts[at]]
        for item, reached in index.search(terms[starts[at] : stops[at]].tolist(), score):
            told = index.holds(item, words, first[i], last[i], overlap)
            if told:
                yield int(text[i]), index.ids[item], reached, *told


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    score: float = SCORE,
    overlap: float = OVERLAP,
    items_per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) per document and item in it.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Of several
    passages with the same item, the one with the highest score is told. Null texts
    and texts without words hold nothing. Items of fewer than ``SHINGLE_WORDS`` words
    say nothing of where they come from and are held by nothing. An index has at most
    about ``items_per_index`` items; results don't depend on it.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    parts = max(1, -(-items.count() // items_per_index))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int"))
    told = stored(item_words(items), "item-words")
    figures = told.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    terms = told.select("part", F.explode("terms").alias("term"))
    holders = terms.distinct().join(terms.groupBy("term").count(), "term")
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    rows = documents.select("doc_id", "text")
    out = None
    for part in range(parts):
        own = items.where(F.col("part") == part).select("item_id", "text")
        held = {r["term"]: r["count"] for r in holders.where(F.col("part") == part).collect()}
        whole = Benchmark(figures[0], figures[1] or 1.0, figures[2] or 1, held)
        shared = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.collect()], whole))

        def change(batch: pa.RecordBatch, shared=shared) -> Iterator[pa.RecordBatch]:
            data, offsets = text_buffers(batch.column(1))
            best: dict[tuple, tuple] = {}
            for start, stop in slices(offsets):
                words = split_words(data, offsets[start : stop + 1], LETTERS)
                for text, item, *told in _matches(shared.value, words, score, overlap):
                    key = (start + text, item)
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), tuple(told))
            docs = batch.column(0)
            rows = [(docs[row].as_py(), item, *told) for (row, item), told in best.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

        found = map_batches(rows, change, schema)
        if parts > 1:
            # The driver and the tasks hold one index at a time.
            found = stored(found, "held-items")
            shared.unpersist()
        out = found if out is None else out.unionByName(found)
    return out


def without_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item; rows without a doc_id stay."""
    found = contaminated(documents, benchmark, **options).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
