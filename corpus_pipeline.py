"""Turn a table of documents into packed training sequences.

Each stage is a function of (spark, docs, source folder) on what the stage before it
kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm import quality
from promolake.llm.jobs import LEAST_QUALITY, PASSAGE_BYTES, quality_model
from promolake.llm.line_chunks import remove_repeated_chunks
from promolake.llm.near_duplicates import near_duplicates
from promolake.llm.packing import pack_documents
from promolake.llm.repeats import remove_repeats
from promolake.session import job_dir
from promolake.sources.tables import read_table


def with_text(rows: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``row`` with another text; a column ``n_chars`` follows the text."""
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject the documents that the quality classifier scores below the limit."""
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    scored = quality.score_texts(docs, quality_model(spark, docs, source_dir), score=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep runs of lines that several documents share in one of them."""
    return with_text(remove_repeated_chunks(docs), F.col("text"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each class of near-duplicates."""
    dropped = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove the passages of about fifty words or more that still occur more than once.

    What is left of a character cut in two goes with them, as does any replacement character.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return with_text(remove_repeats(docs, PASSAGE_BYTES), text, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``source_dir``, each written to the shared folder before the next."""
    docs, folder = read_table(spark, source_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
