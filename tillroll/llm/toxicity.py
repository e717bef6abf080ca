"""Scores the toxicity of texts with a support vector machine over a string kernel.

The kernel of two words compares their subsequences of three letters, which may have
gaps, so an insult with inserted letters stays close to the plain one. The machine works
in the space of a few landmark words (Nyström approximation) and is trained on labelled
sentences. What the toxic words of a text add up to, alone and against its length, gives its score.

Marks inside words count as nothing and letters that stand alone are joined, so
``i-d.i*o-t`` and ``i d i o t`` read as one word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, with_columns
from tillroll.llm.words import slices, text_buffers

# Most labelled sentences that words are learned from, and the most characters of each.
MOST_SENTENCES = 100_000
MOST_CHARACTERS = 1_000
# Most labelled texts that scores are fitted to.
MOST_TEXTS = 20_000
LANDMARKS = 256
# Most words that set toxic sentences apart to learn from.
TELLING_WORDS = 400
STEM_LETTERS = 5
# Clean words to begin training with, and those added in each round because they score highest.
CLEAN_WORDS = 4_000
HARD_WORDS = 1_000
ROUNDS = 4
# A gap's letter multiplies the weight of a subsequence; all three letters lie within four places after the first.
GAP_WEIGHT = 0.6
GAPS = [(second, third) for third in range(2, 5) for second in range(1, third)]
_SYMBOLS = 32
RIDGE = 0.01
# Chance that any word is taken for a telling one by accident.
_ACCIDENT = 0.01

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Letters are numbered from 1, A-Z as a-z; bytes beyond ASCII share the numbers from 27 on; others are 0.
_NUMBER = np.zeros(256, dtype=np.uint8)
_NUMBER[ord("a") : ord("z") + 1] = _NUMBER[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_NUMBER[0x80:] = 27 + np.arange(0x80) % 5


@dataclass
class Words:
    """Words as runs of letter numbers in ``letters``, each with a 0 before and after it."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _packed(words: pa.Array) -> Words:
    """Words made of ASCII codes of letter numbers, laid out for the kernel."""
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    places = np.arange(len(words), dtype=np.int64) + 1
    letters = np.zeros(offsets[-1] - offsets[0] + len(words) + 1, dtype=np.uint8)
    starts, ends = offsets[:-1] - offsets[0] + places, offsets[1:] - offsets[0] + places
    inside = np.ones(len(letters), dtype=bool)
    inside[0] = inside[ends] = False
    letters[inside] = data[offsets[0] : offsets[-1]] & (_SYMBOLS - 1)
    return Words(letters, starts, ends)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of the texts that ``offsets`` delimits in ``data``, and where those of each text begin."""
    numbers, spaces = _NUMBER[data], _SPACE[data]
    opens = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(spaces, out=opens[1:])
    letter = numbers > 0
    at = np.flatnonzero(letter)
    text = np.searchsorted(offsets, at, "right")
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (opens[at[1:]] != opens[at[:-1]]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(begins)
    # A letter alone continues the letter alone before it in the same text.
    single = np.diff(np.append(starts, len(at))) == 1
    joined = np.zeros(len(starts), dtype=bool)
    joined[1:] = single[1:] & single[:-1] & (text[starts[1:]] == text[starts[:-1]])
    starts = starts[~joined]
    # As ASCII letters, so that Arrow can tell words apart as texts.
    letters = numbers[at] | 0x60
    borders = np.append(starts, len(at)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders), pa.py_buffer(letters))
    return words, np.searchsorted(text[starts], np.arange(1, len(offsets) + 1))


def _subsequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Places, numbers and weight of the words' subsequences of three letters, borders included."""
    close = np.repeat(words.ends, words.ends - words.starts + 1)
    letters = np.append(words.letters, np.zeros(GAPS[-1][1], np.uint8)).astype(np.int32)
    n = len(close)
    places = np.arange(n)
    for second, third in GAPS:
        number = (letters[:n] * _SYMBOLS + letters[second : second + n]) * _SYMBOLS + letters[third : third + n]
        yield places + third <= close, number, GAP_WEIGHT ** (third - 2)


def kernel_sums(words: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each word the weighted sum of its subsequences, scaled by the root of its length."""
    if not len(words):
        return np.zeros(0)
    packed = _packed(words)
    total = np.zeros(len(packed.letters) - 1)
    for inside, number, weight in _subsequences(packed):
        total += weight * inside * weights[number]
    return np.add.reduceat(total, packed.starts - 1) / np.sqrt(packed.ends - packed.starts + 1)


def _features(words: pa.Array) -> np.ndarray:
    """One row for each of a few words: the weights of all subsequences."""
    packed = _packed(words)
    word = np.repeat(np.arange(len(words)), packed.ends - packed.starts + 1)
    out = np.zeros((len(words), _SYMBOLS**3), dtype=np.float32)
    for inside, number, weight in _subsequences(packed):
        np.add.at(out, (word[inside], number[inside]), weight)
    return out / np.sqrt(packed.ends - packed.starts + 1)[:, None]


def _machine(points: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of the linear machine with squared hinge loss, by Newton steps over the violating points."""
    points = np.column_stack([points, np.ones(len(points))])
    ridge = np.eye(points.shape[1])
    ridge[-1, -1] = 1e-6
    weights, active = np.zeros(points.shape[1]), np.ones(len(points), dtype=bool)
    for _ in range(30):
        near = points[active] * cost[active, None]
        weights = np.linalg.solve(ridge + near.T @ points[active], near.T @ signs[active])
        violating = signs * (points @ weights) < 1
        if (violating == active).all():
            break
        active = violating
    return weights


@dataclass
class Classifier:
    """A weight for each subsequence, what every word starts from, and how a text's figures give its score."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def margins(self, words: pa.Array) -> np.ndarray:
        """Above 0 for words that are likely toxic."""
        return kernel_sums(words, self.weights) + self.bias

    def figures(self, texts: pa.Array) -> np.ndarray:
        """For each text what its toxic words add up to, each up to 1 and together up to 3, and that sum against its length."""
        data, offsets = text_buffers(texts)
        parts, firsts, before = [], [np.zeros(1, np.int64)], 0
        for first, last in slices(offsets):
            words, begin = split_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            parts.append(words)
            firsts.append(begin[1:] + before)
            before += len(words)
        encoded = pa.chunked_array(parts, pa.large_string()).combine_chunks().dictionary_encode()
        harm = self.margins(encoded.dictionary).clip(0, 1)[encoded.indices.to_numpy()]
        firsts = np.concatenate(firsts)
        total = np.diff(np.append(0, np.cumsum(harm))[firsts]).round(9)
        return np.column_stack([total.clip(0, 3), total / (1 + np.diff(firsts) / 100)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _chance(self.figures(texts), self.scale)


def _chance(figures: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(figures @ scale[:-1] + scale[-1]).clip(-30, 30)))


def _fitted_scale(figures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of the figures, and a constant, of a logistic regression with a slight ridge."""
    points, scale = np.column_stack([figures, np.ones(len(figures))]), np.zeros(figures.shape[1] + 1)
    for _ in range(50):
        chance = _chance(figures, scale)
        slope = points.T @ (toxic - chance) - RIDGE * scale
        bend = (points * (chance * (1 - chance))[:, None]).T @ points + RIDGE * np.eye(len(scale))
        step = np.linalg.solve(bend, slope)
        scale += step * min(1, 4 / np.abs(step).max().clip(1e-12))
    return scale


def _telling(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Which words stand in toxic texts so much oftener than ``share`` that it can't be chance."""
    seen = toxic + clean
    rate = toxic / seen
    surprise = toxic * np.log(rate.clip(1e-9) / share) + clean * np.log((1 - rate).clip(1e-9) / (1 - share))
    return (rate > max(0.5, share)) & (surprise > math.log(len(seen) / _ACCIDENT))


def _with_insertions(words: pa.Array) -> pa.Array:
    """The words and, for each of their places, one with a letter inserted there, taken in turn from the alphabet."""
    out, turn = words.to_pylist(), 0
    for word in words.to_pylist():
        for place in range(1, len(word)):
            out.append(word[:place] + chr(ord("a") + turn % 26) + word[place:])
            turn += 7
    return pa.array(out, pa.large_string())


def _word_machine(sentences: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Subsequence weights and constant of the machine that tells the words of toxic sentences from others."""
    nothing = np.zeros(_SYMBOLS**3), -1.0
    data, offsets = text_buffers(sentences)
    if not toxic.any() or toxic.all():
        return nothing
    words, firsts = split_words(data[offsets[0] : offsets[-1]], offsets - offsets[0])
    encoded = words.dictionary_encode()
    known, index = encoded.dictionary, encoded.indices.to_numpy()
    # A word counts once a sentence.
    pairs = np.unique(np.repeat(np.arange(len(toxic)), np.diff(firsts)) * len(known) + index)
    index, from_toxic = pairs % len(known), toxic[pairs // len(known)]
    in_toxic, in_clean = (np.bincount(index[side], minlength=len(known)) for side in (from_toxic, ~from_toxic))
    # Words with the same beginning are often forms of one insult; together they are frequent enough to tell.
    stems = pc.utf8_slice_codeunits(known, 0, STEM_LETTERS).dictionary_encode().indices.to_numpy()
    by_stem = _telling(np.bincount(stems, in_toxic), np.bincount(stems, in_clean), from_toxic.mean())[stems]
    telling = _telling(in_toxic, in_clean, from_toxic.mean()) | (by_stem & (in_toxic > in_clean))
    telling = np.flatnonzero(telling)
    if not len(telling):
        return nothing
    telling = telling[np.argsort(-in_toxic[telling], kind="stable")][:TELLING_WORDS]
    by_count = np.argsort(-in_clean, kind="stable")
    clean = np.setdiff1d(by_count[in_clean[by_count] > 0], telling, assume_unique=True)
    clean = clean[np.argsort(-in_clean[clean], kind="stable")]
    chosen = clean[np.unique(np.geomspace(1, len(clean), CLEAN_WORDS).astype(np.int64)) - 1]
    features = _features(known.take(pa.array(np.concatenate([telling[: LANDMARKS // 2], chosen])[:LANDMARKS])))
    values, vectors = np.linalg.eigh((features @ features.T).astype(np.float64))
    used = values > 1e-6 * values[-1]
    directions = (vectors[:, used] / np.sqrt(values[used])).T @ features
    bad = _with_insertions(known.take(pa.array(telling)))
    for _ in range(ROUNDS):
        trained_on = pa.concat_arrays([bad, known.take(pa.array(chosen))])
        points = np.column_stack([kernel_sums(trained_on, direction) for direction in directions])
        signs = np.where(np.arange(len(points)) < len(bad), 1.0, -1.0)
        cost = np.concatenate([np.full(len(bad), 10.0), in_clean[chosen].clip(1, 10)])
        machine = _machine(points, signs, cost)
        weights, bias = machine[:-1] @ directions, float(machine[-1])
        margins = kernel_sums(known.take(pa.array(clean)), weights) + bias
        chosen = np.union1d(chosen, clean[np.argsort(-margins, kind="stable")[:HARD_WORDS]])
    return weights, bias


def share(rows: DataFrame, text: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, chosen by a hash of column ``text``, or all if there are fewer."""
    place = F.pmod(F.xxhash64(text), F.lit(1 << 30))
    return rows.where(place < int((1 << 30) * min(1.0, most / max(rows.count(), 1))))


def fit(labelled: DataFrame, most_sentences: int = MOST_SENTENCES, most_texts: int = MOST_TEXTS) -> Classifier:
    """A classifier learned from ``labelled`` (text, toxic).

    Words are learned from about ``most_sentences`` different sentences of these texts; a
    sentence that stands in a clean text too is clean. What toxic words mean for a whole
    text is then learned from about ``most_texts`` different texts. With no words that set
    toxic texts apart, all texts get about the share of toxic ones. Rows with a null are
    left out.
    """
    labelled = labelled.select("text", "toxic").dropna()
    sentences = labelled.select("toxic", F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
    sentences = share(sentences.where(F.length("sentence").between(1, MOST_CHARACTERS)), "sentence", most_sentences)
    sample = sentences.groupBy("sentence").agg(F.min("toxic").alias("toxic")).orderBy("sentence").toArrow()
    classifier = Classifier(*_word_machine(_column(sample, "sentence"), _flags(sample)), np.zeros(3))
    texts = share(labelled, "text", most_texts).groupBy(F.xxhash64("text").alias("id")).agg(F.first("text").alias("text"), F.min("toxic").alias("toxic"))
    known = labelled.sparkSession.sparkContext.broadcast(classifier)

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        harm, density = known.value.figures(batch.column(0)).T
        yield pa.RecordBatch.from_arrays([pa.array(harm), pa.array(density), batch.column(1)], ["harm", "density", "toxic"])

    measured = map_batches(texts.select("text", "toxic"), measure, "harm double, density double, toxic boolean")
    measured = measured.orderBy("harm", "density", "toxic").toArrow()
    figures = np.column_stack([_column(measured, "harm").to_numpy(), _column(measured, "density").to_numpy()])
    classifier.scale = _fitted_scale(figures, _flags(measured))
    return classifier


def _flags(rows: pa.Table) -> np.ndarray:
    return _column(rows, "toxic").to_numpy(zero_copy_only=False).astype(bool)


def _column(rows: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays([pa.array([], rows.schema.field(name).type), *rows[name].chunks])


def score(texts: DataFrame, classifier: Classifier) -> DataFrame:
    """``texts`` with ``toxicity``, from 0 to 1; null texts count as empty.

    A column of that name is replaced; all others stay.
    """
    texts = texts.drop("toxicity")
    known = texts.sparkSession.sparkContext.broadcast(classifier)
    place = texts.columns.index("text")

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = pa.array(known.value.scores(batch.column(place)), pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    return map_batches(texts, change, with_columns(texts, "toxicity double"))
