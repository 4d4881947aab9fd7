"""Prepares a document table for training: quality, near-duplicates, benchmark leaks, personal data, packing.

Each stage takes the documents that the one before it kept, written as Parquet.
All but the last return the columns of ``documents``; the last returns where each
piece of a document lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from editpulse.llm.benchmark_leaks import drop_leaking
from editpulse.llm.near_duplicates import drop_near_duplicates
from editpulse.llm.packing import pack
from editpulse.llm.personal_data import mask_personal_data
from editpulse.llm.quality import drop_low_quality
from editpulse.llm.staging import Stage
from editpulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids into sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        written = Stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            before.delete()
        docs, before = written.df, written
    return docs
