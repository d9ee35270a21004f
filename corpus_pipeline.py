"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of ``documents``; the last one returns the packed pieces.  ``folder``
holds the stored tables, of which decontamination reads ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfprice.llm.decontamination import drop_contaminated
from shelfprice.llm.language_id import drop_unidentified
from shelfprice.llm.line_dedup import drop_repeated_lines
from shelfprice.llm.near_duplicates import drop_near_duplicates
from shelfprice.llm.packing import pack_documents
from shelfprice.llm.scratch import Scratch


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is known."""
    return drop_unidentified(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", identify),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs, scratch = spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
    return docs
