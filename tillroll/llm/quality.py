"""Text quality learned from overlapping heuristics, without labelled examples.

Simple labellers vote good or bad on each text, or abstain. How often each pattern of
votes occurs in the corpus is enough for expectation-maximisation to estimate the
labellers' accuracies and from them the chance that a text with a pattern is good.
These chances train a linear scorer on hashed trigrams of letter shapes, which then
scores every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, with_columns
from tillroll.llm.words import ASCII_SPACE, Words, alphabet, slices, split_words, text_buffers

LETTERS = alphabet(ASCII_SPACE, lower=True)
BAD, GOOD, ABSTAIN = 0, 1, 2
BUCKETS = 1024
STEPS = 8
LONG_WORDS = 20
_WIDTH = BUCKETS + 3 * STEPS + 1
# Texts that the scorer is trained on, about; all texts count for the vote patterns.
SAMPLE = 3_000
# Texts are kept from this quality on: low, so that odd but sound texts stay.
KEEP_FROM = 0.25


def _byte_class(members: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    return out


_UPPER = _byte_class(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = _UPPER | _byte_class(bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]))
_SYMBOL = _byte_class(b"#$%&*+/<=>@\\^_`{|}~[]")
_STOP = _byte_class(b".,;:?")
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[_LETTER] = ord("a")
_SHAPES[_UPPER] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("a")


@dataclass
class Measures:
    """Figures of consecutive texts; shares are of words unless named otherwise."""

    words: np.ndarray
    symbols: np.ndarray
    marked: np.ndarray
    capitals: np.ndarray
    shouts: np.ndarray
    stops: np.ndarray
    most_frequent: np.ndarray
    variety: np.ndarray
    repeats: np.ndarray


def _different(text: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different hashes each text has, and how often it has its most frequent one."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    most = np.zeros(size, dtype=np.int64)
    np.maximum.at(most, text[starts], np.diff(np.r_[starts, len(text)]))
    return np.bincount(text[starts], minlength=size), most


def measure(words: Words, offsets: np.ndarray) -> Measures:
    piece = words.data[offsets[0] : offsets[-1]]
    counts = words.counts()
    some = np.maximum(counts, 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets - offsets[0]])

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.firsts]) / some

    last = words.data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    different, most = _different(words.text_of_word(), words.hashes, len(counts))
    triples = words.window_starts(3)
    different_triples, _ = _different(words.text_of_word()[triples], words.window_hashes(3, triples), len(counts))
    return Measures(
        words=counts,
        symbols=per_text(_SYMBOL[piece]) / some,
        marked=per_word(~_LETTER[last] & ~_STOP[last]),
        capitals=per_text(_UPPER[piece]) / np.maximum(per_text(_LETTER[piece]), 1),
        shouts=per_text(piece == ord("!")) / some,
        stops=per_word(_STOP[last]),
        most_frequent=most / some,
        variety=different / some,
        repeats=1 - different_triples / np.maximum(counts - 2, 1),
    )


def _vote(figure: np.ndarray, good: float, bad: float) -> np.ndarray:
    """Good up to ``good``, bad from ``bad`` on; the other way round if ``good`` is larger."""
    if good > bad:
        figure, good, bad = -figure, -good, -bad
    return np.where(figure <= good, GOOD, np.where(figure >= bad, BAD, ABSTAIN))


def _in_long_texts(votes: np.ndarray, measures: Measures) -> np.ndarray:
    return np.where(measures.words >= LONG_WORDS, votes, ABSTAIN)


LABELLERS: list[Callable[[Measures], np.ndarray]] = [
    lambda m: _vote(m.symbols, 0.05, 0.3),
    lambda m: _vote(m.marked, 0.05, 0.3),
    lambda m: _vote(m.capitals, 0.1, 0.4),
    lambda m: _vote(m.shouts, 0.02, 0.3),
    lambda m: _in_long_texts(_vote(m.most_frequent, 0.15, 0.4), m),
    lambda m: _in_long_texts(_vote(m.variety, 0.4, 0.2), m),
    lambda m: _in_long_texts(_vote(m.repeats, 0.2, 0.4), m),
    lambda m: _in_long_texts(_vote(m.stops, 0.04, 0.01), m),
]


def vote_patterns(measures: Measures) -> np.ndarray:
    """One number per text that holds the votes of all labellers."""
    out = np.zeros(len(measures.words), dtype=np.int64)
    for labeller in LABELLERS:
        out = out * 3 + labeller(measures)
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The chance that a text with each pattern is good, and the labellers' vote rates.

    Rates are indexed by labeller, class (bad, good) and vote. Votes are taken as
    independent within a class, an abstention tells nothing, and good texts are assumed to
    be what most labellers call good.
    """
    votes = (patterns[:, None] // 3 ** np.arange(len(LABELLERS) - 1, -1, -1)) % 3
    cast = np.eye(3)[votes][:, :, :ABSTAIN]
    lead = (votes == GOOD).sum(axis=1) - 3 * (votes == BAD).sum(axis=1)
    good = np.where(lead > 0, 0.9, 0.1)
    rates = np.zeros((len(LABELLERS), 2, ABSTAIN))
    for _ in range(rounds):
        for group, share in enumerate((1 - good, good)):
            told = np.einsum("p,plv->lv", share * counts, cast) + 0.1
            rates[:, group] = told / told.sum(axis=1, keepdims=True)
        prior = ((good * counts).sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + np.einsum("plv,lv->p", cast, np.log(rates[:, 1] / rates[:, 0]))
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return good, rates


def features(words: Words, offsets: np.ndarray, measures: Measures) -> np.ndarray:
    """Hashed shape trigrams as roots of their shares, steps of how much a long text repeats, and a constant."""
    size = len(offsets) - 1
    out = np.zeros((size, _WIDTH))
    shapes = _SHAPES[words.data[offsets[0] : offsets[-1]]].astype(np.uint32)
    if len(shapes) > 2:
        mixed = (shapes[:-2] * np.uint32(0x9E3779B1) + shapes[1:-1] * np.uint32(0x85EBCA6B) + shapes[2:]) * np.uint32(0xC2B2AE35)
        text = np.repeat(np.arange(size), np.diff(offsets))
        inside = text[:-2] == text[2:]
        places = text[:-2][inside] * BUCKETS + (mixed[inside] >> np.uint32(22))
        counts = np.bincount(places, minlength=size * BUCKETS).reshape(size, BUCKETS)
        out[:, :BUCKETS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    long_texts = np.flatnonzero(measures.words >= LONG_WORDS)
    for i, figure in enumerate((measures.variety, measures.most_frequent, measures.repeats)):
        step = np.minimum((figure[long_texts] * STEPS).astype(int), STEPS - 1)
        out[long_texts, BUCKETS + i * STEPS + step] = 1
    out[:, -1] = 1
    return out


def train(rows: np.ndarray, chances: np.ndarray, penalty: float = 0.1, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic model for soft labels, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (guess - chances) + penalty * weights
        curve = (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _measured(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray, Measures]]:
    data, offsets = text_buffers(texts)
    for first, last in slices(offsets):
        own = offsets[first : last + 1]
        words = split_words(data, own, LETTERS)
        yield words, own, measure(words, own)


def fit(documents: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Scorer weights learned from ``documents`` (text).

    Votes are counted over all texts. The scorer is trained on at most about ``sample``
    different texts, picked by a hash, so what reaches the driver has a fixed bound.
    """

    def patterns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        told = np.concatenate([vote_patterns(m) for _, _, m in _measured(batch.column(0))])
        pattern, count = np.unique(told, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], ["pattern", "n"])

    texts = documents.select("text").where(F.length("text") > 0)
    counted = map_batches(texts, patterns, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return np.zeros(_WIDTH)
    good, _ = estimate(counted["pattern"].to_numpy(np.int64), counted["n"].to_numpy(np.float64))
    chance = dict(zip(counted["pattern"], good, strict=True))
    share = sample / int(counted["n"].sum())

    def examples(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words, own, measures in _measured(batch.column(0)):
            rows = features(words, own, measures).astype(np.float32)
            told = [chance.get(p, 0.5) for p in vote_patterns(measures).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows]), pa.array(told)], ["row", "chance"])

    # Copies of a text are picked together, so each text counts once.
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30))).distinct()
    rows = map_batches(picked, examples, "row binary, chance double").toPandas()
    if rows.empty:
        return np.zeros(_WIDTH)
    matrix = np.frombuffer(b"".join(rows["row"]), dtype=np.float32).reshape(len(rows), -1)
    return train(matrix.astype(np.float64), rows["chance"].to_numpy())


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``quality``, from 0 to 1, and ``keep``, whether it is at least ``KEEP_FROM``.

    A null or empty text has quality 0. Columns of these names are replaced.
    """
    documents = documents.drop("quality", "keep")
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        told = []
        for words, own, measures in _measured(batch.column(batch.schema.get_field_index("text"))):
            chance = 1 / (1 + np.exp(-features(words, own, measures) @ shared.value))
            told.append(np.where(np.diff(own) > 0, chance, 0.0))
        quality = np.concatenate(told)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(quality), pa.array(quality >= KEEP_FROM)], [*batch.schema.names, "quality", "keep"]
        )

    return map_batches(documents, change, with_columns(documents, "quality double, keep boolean"))
