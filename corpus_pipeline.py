"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, does all its work on what the stage
before it kept, and returns a DataFrame that is written before the next one
starts. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import exact_duplicates, near_duplicates, packing, quality_model, secret_scan
from paddock.llm.jobs import vocabulary
from paddock.operators.staging import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_model.only_good(docs, quality_model.train(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return exact_duplicates.without_copies(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(written(dropped, "dropped"), "doc_id", "left_anti")


def safe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets; every document stays."""
    clean = secret_scan.without_secrets(docs, vocabulary())
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", unlike_documents),
    ("secrets", safe_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the placement of every piece of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
