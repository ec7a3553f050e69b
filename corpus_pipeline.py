"""Prepare a training corpus from raw documents: one stored stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellnest.llm import byte_pairs, exact_copies, language, mixture, near_copies
from cellnest.llm.common import documents, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told."""
    return language.without_unknown_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 0.8 of the five-word shingles in common."""
    return near_copies.without_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixture.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; the ids are what a training run reads."""
    return byte_pairs.encode_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("source mixing", weighted_sources),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
