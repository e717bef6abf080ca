"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model counts n-grams of one to three characters, lower-cased, with every run
position that is no letter read as one and the same mark. It is fitted on a
sample of labelled texts of bounded size, sent to every executor as a matrix of
log-probabilities (buckets by languages) and applied to whole texts in batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, with_columns
from tillroll.llm.words import slices, text_buffers

UNKNOWN = "und"
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
# Labelled texts of each language that the model is fitted on, about.
SAMPLE_PER_LANGUAGE = 2_000
MOST_LANGUAGES = 500
_STEPS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)
_CHARACTERS = 0x110000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter; 0 for what is no letter."""
    out = np.zeros(_CHARACTERS, dtype=np.uint32)
    for code in range(_CHARACTERS):
        letter = chr(code)
        if letter.isalpha():
            low = letter.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


@dataclass
class Model:
    """``weights`` has a row per bucket, and a last one of zeros for places without an n-gram."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of consecutive texts and the offsets of each text in them."""
    piece = data[offsets[0] : offsets[-1]]
    text = piece.tobytes().decode("utf-8", "replace")
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    before = np.zeros(len(piece) + 1, dtype=np.int64)
    np.cumsum((piece & 0xC0) != 0x80, out=before[1:])
    return _letters()[codes], np.minimum(before[offsets - offsets[0]], len(codes))


def _buckets(codes: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the n-gram at each place; ``BUCKETS`` where a text ends too soon."""
    out = np.full(len(codes), BUCKETS, dtype=np.int64)
    size = len(codes) - order + 1
    if size > 0:
        mix = np.full(size, order, dtype=np.uint32)
        letter = np.zeros(size, dtype=bool)
        for i in range(order):
            mix += codes[i : i + size] * _STEPS[i]
            letter |= codes[i : i + size] > 0
        mix ^= mix >> np.uint32(15)
        mix *= np.uint32(0x2C1B3C6D)
        out[:size] = np.where(letter, mix >> np.uint32(16), BUCKETS)
    for back in range(1, order):
        ends = bounds[1:] - back
        out[ends[ends >= bounds[:-1]]] = BUCKETS
    return out


def _count(batch: pa.RecordBatch):
    languages = np.array(batch.column(0).to_pylist(), dtype=object)
    data, offsets = text_buffers(batch.column(1))
    names, number = np.unique(languages.astype(str), return_inverse=True)
    total = np.zeros(len(names) * (BUCKETS + 1), dtype=np.int64)
    for first, last in slices(offsets):
        codes, bounds = _codes(data, offsets[first : last + 1])
        base = np.repeat(number[first:last], np.diff(bounds)) * (BUCKETS + 1)
        for order in ORDERS:
            total += np.bincount(base + _buckets(codes, bounds, order), minlength=len(total))
    total = total.reshape(len(names), -1)[:, :BUCKETS]
    language, bucket = np.nonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(names[language].tolist(), pa.string()), pa.array(bucket.astype(np.int32)), pa.array(total[language, bucket])],
        ["language", "bucket", "n"],
    )


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit on ``labelled`` (text, language, key).

    All rows count for how common a language is. N-grams are counted in whole
    texts of a sample of about ``sample_per_language`` texts a language, picked by
    a hash of ``key``. What reaches the driver is bounded by languages times
    buckets. Rows with a null text or language are left out.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("language").isNotNull())
    totals = {r["language"]: r["count"] for r in rows.groupBy("language").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(totals) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages are labelled")
    languages = sorted(totals)
    if not languages:
        return Model([], np.zeros(0), np.zeros((BUCKETS + 1, 0), dtype=np.float32))
    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("language") == language, sample_per_language / totals[language]).otherwise(share)
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.where(place < share).select("language", "text")
    counts = (
        map_batches(sample, _count, "language string, bucket int, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    weights = np.full((BUCKETS + 1, len(languages)), 0.5)
    column = counts["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)
    weights[counts["bucket"].to_numpy(dtype=np.int64), column] += counts["n"].to_numpy(dtype=np.float64)
    weights = np.log(weights / weights[:BUCKETS].sum(axis=0))
    weights[BUCKETS] = 0
    prior = np.log(np.array([totals[x] for x in languages]) / sum(totals.values()))
    return Model(languages, prior, weights.astype(np.float32))


def _scores(model: Model, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log-probability of each text in each language; texts without characters get the prior."""
    out = np.tile(model.prior, (len(bounds) - 1, 1))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for order in ORDERS:
            gathered = model.weights[_buckets(codes, bounds, order)]
            out[filled] += np.add.reduceat(gathered, bounds[:-1][filled], axis=0, dtype=np.float64)
    return out


def predict(texts: DataFrame, model: Model, column: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score``, the probability of that language.

    A null text, or one without a letter, gets ``und`` and score 0, and so does
    every text if nothing was learned. Columns of these names are replaced; equal
    probabilities go to the language whose name sorts first.
    """
    kept = texts.drop("lang_pred", "score")
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def change(batch: pa.RecordBatch):
        known = shared.value
        data, offsets = text_buffers(batch.column(batch.schema.get_field_index(column)))
        names: list[str] = []
        scores: list[np.ndarray] = []
        for first, last in slices(offsets):
            codes, bounds = _codes(data, offsets[first : last + 1])
            letters = np.zeros(len(codes) + 1, dtype=np.int64)
            np.cumsum(codes > 0, out=letters[1:])
            sure = np.diff(letters[bounds]) > 0
            if not known.languages:
                sure[:] = False
                names += [UNKNOWN] * len(sure)
                scores.append(np.zeros(len(sure)))
                continue
            logs = _scores(known, codes, bounds)
            best = logs.argmax(axis=1)
            chance = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names += [known.languages[b] if s else UNKNOWN for b, s in zip(best, sure, strict=True)]
            scores.append(np.where(sure, chance, 0.0))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
            [*batch.schema.names, "lang_pred", "score"],
        )

    return map_batches(kept, change, with_columns(kept, "lang_pred string, score double"))
