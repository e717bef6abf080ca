"""What each filter of a corpus removes, alone and after others, in every order.

The ids that fail a filter are kept as sorted posting lists, one for each part of the
corpus and range of ids. A galloping merge of a range's lists tells how many ids lie in
each combination of lists. All unions and differences are sums of these sizes, so no
order of filters is ever run over the documents.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, stored

IDS_PER_RANGE = 1 << 16
PIECE_BYTES = 1 << 20
# Lists beside those of the filters: all ids of a part, and those whose loss or removal is to be counted.
ALL, GOOD, TOXIC = "all", "good", "toxic"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = re.compile(rb"[#$%&*|]")
_SPACE = re.compile(rb"[ \t-\r]")


def _distinct_words(text: bytes) -> tuple[int, int]:
    """Words and distinct words, split at ASCII white space; long texts are split piece by piece."""
    n, seen, at = 0, set(), 0
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = text[at:end].split()
        n += len(words)
        seen.update(words)
        at = end
    return n, len(seen)


def failed_checks(text: str) -> list[str]:
    """The checks that a text fails on its own.

    A: under 100 words. B: fewer than 80% of its words are distinct. C: over 10% of its
    characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    data = text.encode()
    words, distinct = _distinct_words(data)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    fails = {
        "A": words < 100,
        "B": 100 * distinct < 80 * words,
        "C": 100 * capitals > 10 * len(text),
        "D": _MARKS.search(data) is not None,
    }
    return [name for name, failed in fails.items() if failed]


def failures(documents: DataFrame) -> DataFrame:
    """(part, id, lists) for ``documents`` (part, id, text): the filters that each document fails.

    To the checks of single texts comes E: a smaller id has the identical text. A null
    text counts as empty, a null part as an empty string; rows without an id are left
    out. An id with several rows fails what any of them fails.
    """

    def check(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [text.as_py() or "" for text in batch.column(2)]
        digests = [hashlib.blake2b(text.encode(), digest_size=16).digest() for text in texts]
        checks = pa.array([failed_checks(text) for text in texts], pa.list_(pa.string()))
        columns = [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), checks]
        yield pa.RecordBatch.from_arrays(columns, ["part", "id", "digest", "lists"])

    rows = documents.where(F.col("id").isNotNull()).select(F.coalesce("part", F.lit("")).alias("part"), "id", "text")
    checked = stored(map_batches(rows, check, "part string, id bigint, digest binary, lists array<string>"), "checks")
    originals = checked.groupBy("digest").agg(F.min("id").alias("id")).withColumn("original", F.lit(True))
    copied = F.when(F.col("original").isNull(), F.array(F.lit("E"))).otherwise(F.array().cast("array<string>"))
    return checked.join(originals, ["digest", "id"], "left").select("part", "id", F.concat("lists", copied).alias("lists"))


def posting_lists(members: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """(part, id_range, list, ids): the sorted ids of each list of ``members`` (part, id, lists).

    Repeated ids count once. Each range has a list called ``all`` as well.
    """
    names = F.concat("lists", F.array(F.lit(ALL)))
    return (
        members.select("part", F.floor(F.col("id") / ids_per_range).alias("id_range"), F.explode(names).alias("list"), "id")
        .groupBy("part", "id_range", "list")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )


def _gallop(ids: Sequence[int], at: int, stop: int) -> int:
    """The place of the first id from ``at`` on that is not below ``stop``, found in growing steps."""
    step = 1
    while at + step < len(ids) and ids[at + step] < stop:
        at += step
        step *= 2
    return bisect_left(ids, stop, at, min(at + step + 1, len(ids)))


def region_sizes(lists: dict[str, Sequence[int]]) -> Counter[frozenset[str]]:
    """How many ids lie in exactly these lists, for each combination that occurs.

    Merges all sorted lists at once. Where one list runs on alone, its ids up to the
    next id of any other are skipped by galloping.
    """
    sizes: Counter[frozenset[str]] = Counter()
    at = {name: 0 for name, ids in lists.items() if len(ids)}
    alone = {name: frozenset([name]) for name in at}
    while at:
        heads = {name: lists[name][place] for name, place in at.items()}
        least = min(heads.values())
        first = [name for name, head in heads.items() if head == least]
        if len(first) == 1:
            name = first[0]
            others = [head for head in heads.values() if head != least]
            end = _gallop(lists[name], at[name], min(others)) if others else len(lists[name])
            sizes[alone[name]] += end - at[name]
            at[name] = end
        else:
            sizes[frozenset(first)] += 1
            for name in first:
                at[name] += 1
        for name in first:
            if at[name] == len(lists[name]):
                del at[name]
    return sizes


def combination_sizes(lists: DataFrame) -> DataFrame:
    """(part, lists, n): the number of ids in exactly these posting lists, summed over all ranges."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        sizes = region_sizes({name: ids.tolist() for name, ids in zip(group["list"], group["ids"], strict=True)})
        rows = [(group["part"].iat[0], ",".join(sorted(names)), n) for names, n in sizes.items()]
        return pd.DataFrame(rows, columns=["part", "lists", "n"])

    merged = lists.groupBy("part", "id_range").applyInPandas(merge, "part string, lists string, n bigint")
    return merged.groupBy("part", "lists").agg(F.sum("n").alias("n"))


def _part_report(sizes: list[tuple[frozenset[str], int]], filters: str) -> Iterator[tuple]:
    def count(*needed: str, without: Sequence[str] = ()) -> int:
        return sum(n for lists, n in sizes if lists.issuperset(needed) and lists.isdisjoint(without))

    known: dict[tuple[str, frozenset[str]], tuple[int, ...]] = {}
    orders = list(permutations(filters))
    for order in orders:
        for step, name in enumerate(order):
            before = frozenset(order[:step])
            if (name, before) not in known:
                removed = count(name, without=before)
                losses = (count(name, GOOD, without=before), count(name, TOXIC, without=before))
                kept = count(ALL, without=before | {name})
                known[name, before] = (kept, removed, count(name) - removed, *losses)
    unique = {name: count(name, without=set(filters) - {name}) for name in filters}
    total = Counter({name: 0 for name in filters})
    for order in orders:
        for step, name in enumerate(order):
            total[name] += known[name, frozenset(order[:step])][1]
    for order in orders:
        for step, name in enumerate(order):
            kept, removed, redundant, good, toxic = known[name, frozenset(order[:step])]
            yield "".join(order), step + 1, kept, removed, redundant, unique[name], good, toxic, total[name]


def order_report(sizes: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """For every part and order of ``filters``, what each step keeps, removes and finds removed already.

    ``unique_fails`` counts ids that fail this filter only; ``shapley`` is what the filter
    removes summed over all orders. Lists named good and toxic count into ``good_lost``
    and ``toxic_lost``. A part has at most one row for each combination of lists.
    """
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def report(group: pd.DataFrame) -> pd.DataFrame:
        sizes = [(frozenset(lists.split(",")), int(n)) for lists, n in zip(group["lists"], group["n"], strict=True)]
        out = pd.DataFrame(_part_report(sizes, filters), columns=["filter_order", "step", *counts])
        out.insert(0, "part", group["part"].iat[0])
        return out

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in counts)
    return sizes.groupBy("part").applyInPandas(report, schema)


def with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` (part, id, lists) with the lists good and toxic, from ``labels`` (id, good, toxic).

    An id with several labels is good, or toxic, if one of them says so.
    """
    marks = labels.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    named = F.array_compact(F.array(F.when(F.col("good"), F.lit(GOOD)), F.when(F.col("toxic"), F.lit(TOXIC))))
    return members.join(marks, "id", "left").select("part", "id", F.concat("lists", named).alias("lists"))


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The report of all orders over ``documents`` (part, id, text) and ``labels`` (id, good, toxic).

    No documents, no rows.
    """
    return order_report(combination_sizes(posting_lists(with_labels(failures(documents), labels))))
