"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py FOLDER_WITH_DOCUMENTS NEW_OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return unmodified rows of the documents table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from courselake.llm.exact_dedup import drop_exact_duplicates
from courselake.llm.language import filter_by_language_share, train_language_model
from courselake.llm.minhash_dedup import drop_near_duplicates
from courselake.llm.mixing import cycling_weights, mix_sources
from courselake.llm.packing import pack_documents
from courselake.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    default_tokenizer_path,
    read_documents,
)
from courselake.llm.steps import finish
from courselake.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in the languages labeled in the corpus."""
    return filter_by_language_share(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Repeated documents keep their id."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into 2,048-token sequences."""
    return pack_documents(
        docs, default_tokenizer_path(), END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = finish(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("source", help="a folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
