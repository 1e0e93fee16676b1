"""Jobs that run each operator on a folder of tables with production settings. Large outputs are returned as hashes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from courselake.llm.embedding_dedup import find_embedding_duplicate_groups
from courselake.llm.exact_dedup import exact_duplicate_groups
from courselake.llm.language import identify_languages, train_language_model
from courselake.llm.line_dedup import remove_repeated_chunks
from courselake.llm.minhash_dedup import find_near_duplicate_groups
from courselake.llm.mixing import cycling_weights, plan_mix
from courselake.llm.packing import pack_documents
from courselake.llm.pii import find_pii, train_pii_tagger
from courselake.llm.pii_examples import build_training_examples
from courselake.llm.pii_patterns import PII_KINDS
from courselake.llm.substring_dedup import remove_repeated_spans
from courselake.llm.suffix_dedup import remove_repeated_bytes

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the production tokenizer, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and holding out the rest for evaluation."""
    docs = read_documents(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of embeddings with the same label and a cosine similarity of at least 0.93."""
    return find_embedding_duplicate_groups(
        spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93, within="label"
    )


def repeated_word_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word spans that occurred earlier in the corpus and return per-document statistics."""
    cleaned = remove_repeated_spans(read_documents(spark, folder), min_words=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_byte_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and return per-document statistics."""
    cleaned = remove_repeated_bytes(read_documents(spark, folder), min_bytes=200)
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, threshold=0.85
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document. The counts and hash cover regex matches only; ``spans`` also includes tagged spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, folder)
    return find_pii(docs, train_pii_tagger(build_training_examples(docs))).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        sha2(format_spans(col("pattern_spans")), 256).alias("base_sha256"),
        format_spans(concat("pattern_spans", "tagged_spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of documents that are identical apart from whitespace."""
    return exact_duplicate_groups(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix, capped at three copies."""
    return plan_mix(read_documents(spark, folder), cycling_weights(SOURCE_WEIGHTS))


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks of lines that occurred earlier in the corpus and return per-document statistics."""
    cleaned = remove_repeated_chunks(read_documents(spark, folder))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        read_documents(spark, folder), default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
