"""One job per operator: each reads a folder of tables and returns its result for a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    byte_pairs,
    contamination,
    exact_duplicates,
    languages,
    near_duplicates,
    packing,
    page_templates,
    passages,
    quality_model,
    quality_rules,
    secret_scan,
    token_alignment,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file, by default the English ranks, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_templates.main_texts(_table(spark, tables_dir, "pages"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text, for every document."""
    return byte_pairs.token_digests(_table(spark, tables_dir, "documents"), vocabulary())


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document is in, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model.train(docs, _table(spark, tables_dir, "labels"))
    return quality_model.scored(docs, model).select(
        "doc_id",
        quality_model.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_model.GOOD_FROM).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    return packing.pack(_table(spark, tables_dir, "documents"), vocabulary())


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_scan.find_secrets(_table(spark, tables_dir, "documents"), vocabulary())


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the line rules for every document."""
    return quality_rules.apply_rules(_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page."""
    return languages.identify(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document is in, and whether it is the one to keep."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    return contamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-pair and the piece vocabulary fit together in every document."""
    docs = _table(spark, tables_dir, "documents")
    return token_alignment.aligned_tokens(docs, vocabulary(), vocabulary(name="piece_bpe_32k.model"))
