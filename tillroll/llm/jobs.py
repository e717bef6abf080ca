"""Named jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang), ``benchmark`` (item_id,
text), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding). The tokenizer jobs read vocabulary files from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, filter_audit, language, licenses, nearest, quality, simhash, substrings, toxicity
from tillroll.llm.frames import map_batches, stored, table

WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter, by checksum of the id, that nothing was learned from.
    """
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = documents.where(~held_out).select("text", F.col("lang").alias("language"), F.col("doc_id").alias("key"))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language.predict(texts, language.fit(labelled)).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=4, most_bits=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses because an earlier one has them, and a digest of the rest."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeated_passages(documents, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how well it matches."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token numbers and of the text decoded from them."""
    coder = spark.sparkContext.broadcast(bpe.WordBpe.load(vocabulary_file(WORD_VOCABULARY)))

    def change(batch: pa.RecordBatch):
        counts, ids, decoded = [], [], []
        for text in batch.column(1):
            tokens = coder.value.encode(text.as_py() or "")
            counts.append(len(tokens))
            ids.append(hashlib.sha256(tokens).hexdigest())
            decoded.append(hashlib.sha256(coder.value.decode(tokens).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_batches(table(spark, data_dir, "documents").select("doc_id", "text"), change, schema)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in steps of 1/1024."""
    vectors = table(spark, data_dir, "embeddings").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    vectors = vectors.select("vec_id", whole)
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, and where."""
    return licenses.license_labels(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document reads, and whether to keep it."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score(documents, quality.fit(documents)).drop("text")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of the filters."""
    documents = table(spark, data_dir, "documents").select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), "text")
    labels = table(spark, data_dir, "labels")
    marks = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(documents, marks)


def toxic_documents(spark: SparkSession, data_dir: str, most_labelled: int = toxicity.MOST_TEXTS) -> DataFrame:
    """How toxic every document is, learned from about ``most_labelled`` of two thirds of the labelled ones.

    ``held_out`` marks the third, by checksum of the id, that nothing was learned from.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    marks = toxicity.share(labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")), "doc_id", most_labelled)
    labelled = stored(documents.join(F.broadcast(marks), "doc_id").select("text", "toxic"), "labelled-texts")
    scored = toxicity.score(documents, toxicity.fit(labelled))
    score = F.col("toxicity").alias("score")
    return scored.select("doc_id", held_out.alias("held_out"), score, (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
