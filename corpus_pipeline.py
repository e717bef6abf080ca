"""From raw documents to token numbers: clean, deduplicate, decontaminate and encode a corpus.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and returns
a DataFrame, which is written as Parquet and read again as the next one's ``docs``.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, jobs, language, simhash, substrings
from tillroll.llm.frames import stored, table


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents whose text has a recognisable language."""
    labelled = docs.select("text", F.col("lang").alias("language"), F.col("doc_id").alias("key"))
    predicted = language.predict(docs, language.fit(labelled))
    return predicted.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Identical rows count once. An id that stands for different texts names none of them, so
    those rows are kept.
    """
    repeated = docs.groupBy("doc_id").count().where((F.col("count") > 1) & F.col("doc_id").isNotNull()).select("doc_id")
    unclear = None
    if not repeated.isEmpty():
        rows = docs.join(repeated, "doc_id").select(docs.columns).distinct()
        ids = rows.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
        unclear = stored(rows.join(ids, "doc_id").select(docs.columns), "repeated-ids")
        merged = rows.join(ids, "doc_id", "left_anti").select(docs.columns)
        docs = stored(docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(merged), "single-ids")
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, most_bits=4)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept if unclear is None else kept.unionByName(unclear)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents of which nothing is left go."""
    cut = substrings.remove_repeated_passages(docs)
    return (
        cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
        .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    return decontamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token numbers of each text."""
    return bpe.encode_texts(docs, jobs.vocabulary_file(jobs.WORD_VOCABULARY))


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES) - 1:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
