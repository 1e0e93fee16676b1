"""Parse delivered CSV into typed rows, applying only row-level validation, and quarantine invalid lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    when,
)

from courselake import defaults
from courselake.operators.frames import union_all
from courselake.quality.lines import (
    filter_lines_by_table,
    parse_lines,
    select_valid_rows,
)
from courselake.quality.rules import MALFORMED
from courselake.schema import MATRICULAS, STORED_TABLES
from courselake.sources.csv_files import read_delivery_files, write_delivery_files
from courselake.sources.scratch import materialize, new_scratch_path
from courselake.sources.tables import TableSource, open_tables
from courselake.sources.warehouse import open_exclusive_warehouse

QUARANTINE = "quarantine"


def _save_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialize the parsed lines. Raw text is nulled for valid lines, since only the quarantine needs it."""
    return materialize(
        parsed.withColumn("texto", when(size("rules") > 0, col("texto")))
    )


def ingest_csv_folder(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    as_of: date = defaults.AS_OF,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Ingest the CSV files in ``source/tabela=<table>/`` into nine typed tables and a quarantine, and return counts.

    The quarantine stores each invalid line's text, file and violated rules. Header lines are quarantined like any other
    invalid line. Counts are computed from the written output. Quoted fields may contain line breaks unless
    ``one_record_per_line`` is set.
    """
    parsed = _save_parsed_lines(
        parse_lines(read_delivery_files(spark, source, one_record_per_line), as_of)
    )
    invalid_lines = parsed.where(size("rules") > 0).select(
        "tabela", "file", "texto", "rules"
    )
    warehouse = open_exclusive_warehouse(spark, target, "ingest_csv")
    warehouse.commit(
        replace={
            **{
                name: select_valid_rows(parsed, table)
                for name, table in STORED_TABLES.items()
            },
            QUARANTINE: invalid_lines,
        }
    )

    valid_dfs = (
        warehouse.read(name).select(lit(name).alias("tabela")) for name in STORED_TABLES
    )
    quarantined = warehouse.read(QUARANTINE).select(
        "tabela", array_contains("rules", MALFORMED).alias("is_malformed")
    )
    return (
        union_all([quarantined, *valid_dfs])
        .groupBy("tabela")
        .agg(
            count("*").alias("n_lines"),
            count_if(isnull("is_malformed")).alias("n_valid"),
            count_if("is_malformed").alias("n_malformed"),
            count_if(~col("is_malformed")).alias("n_rejected"),
        )
    )


def ingest_csv_files(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Write the delivered lines to a landing folder as per-table CSV files, then run ``ingest_csv_folder`` on it."""
    landing_path = write_delivery_files(
        open_tables(spark, source).linhas_csv, new_scratch_path(spark, "landing")
    )
    return ingest_csv_folder(
        spark, landing_path, target=target, as_of=as_of, one_record_per_line=True
    )


def ingest_enrollment_csv(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Save and return the delivered enrollments as typed rows with decimal amounts, and quarantine invalid lines."""
    lines = filter_lines_by_table(open_tables(spark, source).linhas_csv, [MATRICULAS])
    parsed = _save_parsed_lines(parse_lines(lines, defaults.AS_OF, [MATRICULAS]))
    invalid_lines = parsed.where(size("rules") > 0).select(
        "linha_id", "lote_id", "texto", "rules"
    )
    warehouse = open_exclusive_warehouse(spark, target, "ingest_enrollments")
    warehouse.commit(
        replace={
            "matriculas": select_valid_rows(parsed, MATRICULAS, "linha_id"),
            QUARANTINE: invalid_lines,
        }
    )
    return warehouse.read("matriculas").select("linha_id", *MATRICULAS.columns)
