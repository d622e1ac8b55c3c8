"""Corpus jobs: each applies one operator to the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm import byte_pairs, language_model, quality
from promolake.llm.line_chunks import remove_repeated_chunks
from promolake.llm.near_duplicates import near_duplicates
from promolake.llm.packing import pack_documents
from promolake.llm.pieces import round_trip_digests
from promolake.llm.repeats import remove_repeats
from promolake.llm.vector_search import top_k
from promolake.sources.tables import read_table

#: Documents scoring less are rejected as low quality.
LEAST_QUALITY = 0.3
#: Bytes of the shortest passages of 51 words.
PASSAGE_BYTES = 240


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds that a document always belongs to, by its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5))


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids and texts of the documents."""
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, source_dir))


def quality_model(spark: SparkSession, docs: DataFrame, source_dir: str):
    """A quality model trained on the labelled documents outside fold 0."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(docs, labels.where(fold() != 0))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is of good quality, and the verdict; fold 0 is held out of training."""
    docs = documents(spark, source_dir)
    scored = quality.score_texts(docs, quality_model(spark, docs, source_dir))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document encoded into SentencePiece ids and decoded again, as digests."""
    return round_trip_digests(documents(spark, source_dir))


def byte_encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document encoded into byte-level BPE ids and decoded again, as digests."""
    return byte_pairs.round_trip_digests(documents(spark, source_dir))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of each document by a model trained on all documents outside fold 1."""
    docs = documents(spark, source_dir)
    model = language_model.train(docs.where(fold() != 1))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the greatest inner product, in steps of 1/256."""
    sound = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, source_dir, "embeddings").where(sound).select("vec_id", steps.alias("vector"))
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(vectors, queries).withColumn("score", F.col("score").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the runs of lines that they repeat from others."""
    return remove_repeated_chunks(documents(spark, source_dir)).select("row.doc_id", "text", "removed_chunks")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates of each document and its number of links."""
    return near_duplicates(documents(spark, source_dir))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing strings of 400 repeated bytes leaves of each document, as a digest.

    ``n_passages`` counts the bytes of all passages of about fifty words or more that recur,
    the shorter ones that stay included.
    """
    rest = remove_repeats(documents(spark, source_dir), also_count=PASSAGE_BYTES)
    return rest.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.col("n_also").alias("n_passages"))
