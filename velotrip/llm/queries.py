"""The operators of this package with their production parameters, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from velotrip.llm import (chat, decontamination, exact_copies, language_model, line_dedup, mixing, near_duplicates,
                          quality_model, quality_rules, target_sampling, token_counts, toxicity, vector_clusters)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def chat_formatting(messages: DataFrame) -> DataFrame:
    return chat.conversation_digests(messages)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mix_report(table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_model.score_texts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_model.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.judge(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_dedup.passage_report(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_clusters.cluster_report(table(spark, data_dir, "embeddings"))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_sampling.draw_like(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_copies.copy_report(table(spark, data_dir, "documents"))
