"""Groups words with their misspellings, over a whole corpus.

Letters are hashed to a few symbols, so that many words share a reduced form. Each
word is sent to every reduced form within one edit of its own and meets there the
words that have it; the edit distance of the words themselves then decides. Two words
one edit apart have reduced forms at most one edit apart, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, stored
from tillroll.llm.words import slices, text_buffers

SYMBOLS = "012345"
LONG_WORD = 64
# Lower-case ASCII letters and U+00C0 to U+00FF, whose first byte in UTF-8 is 0xC3.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
_LATIN_LEAD = 0xC3
_ASCII_LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are letters, and which of them begin a run of letters within one text.

    ``offsets`` delimits the texts in ``data``, from its first byte to its last.
    """
    lead = data == _LATIN_LEAD
    inside = _ASCII_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[offsets < len(data)]
    begins[borders] = inside[borders]
    return inside, begins


def _words(texts: pa.Array) -> Iterator[pa.Array]:
    data, offsets = text_buffers(texts)
    for first, last in slices(offsets):
        piece = data[offsets[first] : offsets[last]]
        inside, begins = letter_runs(piece, offsets[first : last + 1] - offsets[first])
        letters = _LOWER[piece[inside]]
        starts = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
        yield pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(letters))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): every run of Latin letters in column ``text``, A-Z in lower case, and how often it occurs.

    Null and empty texts have no words; other columns are ignored.
    """

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counted = pa.chunked_array(_words(batch.column(0)), pa.large_string()).value_counts()
        words = counted.field("values").cast(pa.string())
        yield pa.RecordBatch.from_arrays([words, counted.field("counts")], ["word", "n"])

    counts = map_batches(texts.select(F.col("text").cast("string")), count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(word: str) -> Column:
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def _neighbourhood(reduced: str) -> Column:
    """All reduced forms that one edit of ``reduced`` leads to, and itself.

    Of two forms only one leads to the other, so that a pair of words meets once: the
    longer one by a deletion, else the one with the higher symbol by a replacement.
    """
    places = F.sequence(F.lit(1), F.length(reduced))
    symbols = F.array(*map(F.lit, SYMBOLS))

    def deleted(place: Column) -> Column:
        return F.overlay(reduced, F.lit(""), place, F.lit(1))

    def replaced(place: Column) -> Column:
        lower = F.filter(symbols, lambda symbol: symbol < F.substring(F.col(reduced), place, F.lit(1)))
        return F.transform(lower, lambda symbol: F.overlay(reduced, symbol, place, F.lit(1)))

    return F.array_distinct(
        F.concat(F.array(reduced), F.transform(places, deleted), F.flatten(F.transform(places, replaced)))
    )


def _halves(word: str) -> Column:
    """Keys of a long word's halves: of two words one edit apart, one half is the same.

    The halves are those of the shorter word of a pair, so each word has keys for its own
    length and for one letter less.
    """
    keys = []
    for length in (F.length(word), F.length(word) - 1):
        half = F.floor(length / 2).cast("int")
        keys += [F.concat_ws(" ", length, F.md5(F.left(word, half))), F.concat_ws(" ", length, half, F.md5(F.right(word, length - half)))]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, n, other_n): each pair of ``words`` (word, n) that is exactly one edit apart, once.

    An edit inserts, deletes or replaces one code point. Words are to be distinct and
    made of ``LETTERS``. As a neighbourhood grows with the square of a word's length, words
    of over ``LONG_WORD`` letters meet by their halves instead.
    """
    near = F.levenshtein("word", "other", 1) == 1
    columns = ("word", "other", "n", "other_n")
    known = words.where(F.length("word") <= LONG_WORD).select("word", "n", _reduced("word").alias("reduced"))
    sent = known.withColumn("form", F.explode(_neighbourhood("reduced")))
    met = known.select(F.col("reduced").alias("form"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = (F.col("reduced") != F.col("form")) | (F.col("word") < F.col("other"))
    short = sent.join(met, "form").where(once & near).select(*columns)
    halves = words.where(F.length("word") >= LONG_WORD).select("word", "n", F.explode(_halves("word")).alias("half"))
    others = halves.select("half", F.col("word").alias("other"), F.col("n").alias("other_n"))
    one_is_long = F.greatest(F.length("word"), F.length("other")) > LONG_WORD
    long = halves.join(others, "half").where((F.col("word") < F.col("other")) & one_is_long & near)
    return short.unionByName(long.select(*columns).distinct())


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms from word to word ends.

    Each pass doubles the number of forms followed. Forms must not run in circles.
    """
    roots, open_ends = stored(forms.select("word", F.col("form").alias("root")), "word-roots"), True
    while open_ends:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").alias("ahead")),
            "word-roots",
        )
        open_ends = not roots.where(F.col("ahead").isNotNull()).isEmpty()
        roots = roots.drop("ahead")
    return roots


def spelling_variants(texts: DataFrame, least_length: int = 5, least_count: int = 3, more_frequent: int = 2) -> DataFrame:
    """Each word of column ``text`` with the more frequent spelling it may be a slip of.

    Words are runs of Latin letters with at least ``least_length`` letters that occur at
    least ``least_count`` times. Returns word, n (occurrences), n_near (words one edit
    apart), form (the most frequent of them, of equals the first in code-point order, if
    it is ``more_frequent`` times as frequent as the word, else null), form_n and root
    (where following forms ends; the word itself if it has none). No words, no rows.
    """
    counts = word_counts(texts).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = stored(counts, "words")
    near = near_words(words)
    sides = F.array(
        F.struct("word", F.col("other").alias("form"), F.col("other_n").alias("form_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("form"), F.col("n").alias("form_n")),
    )
    best = F.min(F.struct((-F.col("side.form_n")).alias("rank"), "side.form")).alias("best")
    partners = near.select(F.explode(sides).alias("side")).groupBy("side.word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(partners, "word", "left")
    counts_more = -F.col("best.rank") >= more_frequent * F.col("n")
    known = stored(
        joined.select(
            "word",
            F.when(counts_more, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(counts_more, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _with_roots(known.where(F.col("form").isNotNull()))
    columns = ("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    return known.join(roots, "word", "left").select(*columns)
