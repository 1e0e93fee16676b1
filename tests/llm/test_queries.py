"""Tests for the query jobs that read a directory of tables, and for the corpus pipeline."""

import re
from hashlib import sha256
from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from courselake.crosscheck import get_duckdb_query
from courselake.llm import queries
from courselake.llm.steps import finish
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, random_text
from tests.support import assert_same_rows, get_executed_plan, collect_rows

RESULT_TYPES = {
    queries.document_languages: "bigint boolean string double array",
    queries.embedding_duplicates: "bigint bigint bigint boolean",
    queries.repeated_word_spans: "bigint bigint bigint string",
    queries.repeated_byte_spans: "bigint bigint bigint bigint string",
    queries.near_duplicates: "bigint bigint bigint boolean",
    queries.personal_data: "bigint bigint bigint bigint bigint string string",
    queries.exact_duplicates: "bigint bigint bigint boolean string",
    queries.source_mix: "bigint bigint bigint double bigint bigint string",
    queries.repeated_line_chunks: "bigint bigint bigint bigint array string",
    queries.packed_pieces: "bigint bigint bigint bigint bigint bigint bigint",
    corpus_pipeline.run: "bigint bigint bigint bigint bigint bigint binary bigint",
}


def read_document_texts(spark, data_dir):
    return collect_rows(
        queries.read_documents(spark, data_dir).select("doc_id", "text")
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.embedding_duplicates,
        queries.repeated_word_spans,
        queries.near_duplicates,
        queries.exact_duplicates,
    ],
)
def test_job_matches_duckdb_reference(spark, medium, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{medium}/{name}.parquet')"
            )
        expected = pa.table(connection.sql(get_duckdb_query(job.__name__)).arrow())
    actual = job(spark, medium).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def test_byte_spans_match_brute_force(spark, small):
    cleaned_rows = brute_force.without_repeated_bytes(
        read_document_texts(spark, small), 200
    )
    expected = [
        (*counts, len(spans), sha256(cleaned_bytes).hexdigest())
        for *counts, spans, cleaned_bytes in cleaned_rows
    ]
    assert_same_rows(queries.repeated_byte_spans(spark, small), expected)


def test_packed_pieces_have_valid_checksums_and_low_padding(spark, small):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    token_ids = {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in read_document_texts(spark, small)
    }
    pieces = queries.packed_pieces(spark, small).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array(
                token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
            ).tobytes()
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert n_tokens >= 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_exact_dedup_and_mixing_avoid_python_udfs_and_cross_joins(
    spark, small, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    for stage in (corpus_pipeline.remove_exact_copies, corpus_pipeline.mix):
        finish(stage(spark, queries.read_documents(spark, small), small))
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_each_stage_removes_only_expected_documents(spark):
    rng = Random(1)
    clean_rows = [
        (i, random_text(rng, 200), "xx", f"source {i % 3}") for i in range(60)
    ]
    no_language_rows = [(100, "123 456", "xx", "source 0"), (101, None, None, None)]
    exact_duplicate = (102, clean_rows[0][1], None, "source 1")
    near_duplicate = (103, f"{clean_rows[1][1]} more", "xx", "source 2")
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *no_language_rows,
            exact_duplicate,
            near_duplicate,
            clean_rows[2],
        ],
        ", lang string, source string",
    )
    ids_by_stage, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = finish(stage(spark, docs_df, ""))
        ids_by_stage.append(
            sorted(row[0] for row in collect_rows(docs_df.select("doc_id")))
        )
    assert ids_by_stage[:3] == [
        sorted([*range(60), 2, 102, 103]),
        [*range(60), 103],
        [*range(60)],
    ]
    counts_by_source = [
        sum(doc_id % 3 == source for doc_id in ids_by_stage[3]) for source in range(3)
    ]
    assert counts_by_source == pytest.approx([37.5, 15, 7.5], abs=0.5)
    assert (
        sorted(row[0] for row in collect_rows(docs_df.where("start = 0")))
        == ids_by_stage[3]
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, small, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents.parquet", "embeddings.parquet"):
        spark.read.parquet(f"{small}/{name}").limit(0).write.parquet(
            str(data_dir / name)
        )
    return str(data_dir)


@pytest.mark.parametrize("job", RESULT_TYPES)
def test_empty_input_returns_no_rows_with_expected_types(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert [dtype.split("<")[0] for _, dtype in result_df.dtypes] == RESULT_TYPES[
        job
    ].split()
    assert collect_rows(result_df) == []
