"""Database-style inserts: auto-increment ids, column defaults, and skipping rows whose key already exists."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from courselake import defaults
from courselake.functions.dates import to_epoch_micros
from courselake.operators.frames import first_per_key, select_with_join_key, union_all
from courselake.operators.joins import skew_aware_join, prune_for_join
from courselake.operators.numbering import (
    get_max_id,
    number_in_file_order,
    number_in_order,
)
from courselake.plans.curriculum import get_course_lessons
from courselake.quality.lines import (
    filter_lines_by_table,
    parse_lines,
    select_valid_rows,
)
from courselake.quality.rules import natural_key_exprs
from courselake.schema import (
    ACTIVE,
    ALUNOS,
    AULAS,
    AVALIACOES,
    CURSOS,
    MODULOS,
    PROGRESSO_AULAS,
    Table,
)
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables, create_working_copy
from courselake.sources.warehouse import (
    StoredTable,
    Warehouse,
    open_exclusive_warehouse,
)

log = logging.getLogger(__name__)


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add the table columns missing from ``df``, filled with their default or null. Explicit nulls are preserved."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    if missing_required := [
        field.name
        for field in missing_fields
        if field.default is None and not field.nullable
    ]:
        raise ValueError(
            f"An insert into {table.name} must give {', '.join(missing_required)}."
        )
    load_time = f"timestamp_micros({to_epoch_micros(now)})"
    filled = df.withColumns(
        {
            field.name: F.expr((field.default or "NULL").format(now=load_time)).cast(
                field.type
            )
            for field in missing_fields
        }
    )
    return filled.select(
        *table.columns, *(name for name in df.columns if name not in table.columns)
    )


def filter_new_rows(
    candidates: DataFrame,
    existing: DataFrame,
    table: Table,
    order_col: str | None = None,
) -> DataFrame:
    """Return the candidates whose natural key is not in ``existing``.

    If ``order_col`` is given, also deduplicate the candidates, keeping the first row per key.
    """
    key_cols = {
        f"_key_{i}": F.expr(expr) for i, expr in enumerate(natural_key_exprs(table))
    }
    if not key_cols:
        return candidates
    keyed_candidates = candidates.withColumns(key_cols)
    keyed_existing = existing.withColumns(key_cols)
    if order_col:
        keyed_candidates = materialize(
            first_per_key(keyed_candidates, list(key_cols), order_col)
        )
        keyed_existing = prune_for_join(
            keyed_candidates, keyed_existing, list(key_cols)
        )
    return keyed_candidates.join(keyed_existing, list(key_cols), "left_anti").select(
        candidates.columns
    )


def insert_if_absent(
    warehouse: Warehouse,
    table: Table,
    candidates: DataFrame,
    order_col: str | None = None,
    now: datetime = defaults.LOAD_TIME,
) -> DataFrame:
    """Append the candidates with a new natural key, assign them sequential ids, and return the inserted rows.

    ``order_col`` is a unique numeric column, such as the line id, that orders id assignment and resolves duplicate keys
    among the candidates. Without it, the candidates' keys must be distinct. Columns outside the table schema are kept
    in the files as provenance.
    """
    existing = warehouse.read(table.name, table.ddl)
    new_rows = materialize(
        filter_new_rows(candidates.drop("id"), existing, table, order_col)
    )
    max_id = get_max_id(existing)
    numbered = (
        number_in_order(new_rows, "id", order_col, max_id)
        if order_col
        else number_in_file_order(new_rows, "id", max_id)
    )
    staged = warehouse.stage(table.name, with_defaults(numbered, table, now))
    n_inserted = staged.read(warehouse.spark).count()
    if n_inserted:
        warehouse.commit(append={table.name: staged})
    log.info("Added %d rows to %s", n_inserted, table.name)
    return staged.read(warehouse.spark)


def _parse_delivered_rows(lines: DataFrame, table: Table, as_of: date) -> DataFrame:
    return select_valid_rows(
        parse_lines(filter_lines_by_table(lines, [table]), as_of, [table]),
        table,
        "linha_id",
    )


def register_students(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    as_of: date = defaults.AS_OF,
    now: datetime = defaults.LOAD_TIME,
) -> DataFrame:
    """Insert the delivered students with a new email (case-insensitive), assigning consecutive ids in line order.

    Their sign-up time is set to ``now``. Returns the inserted students.
    """
    tables = open_tables(spark, source)
    candidates = _parse_delivered_rows(tables.linhas_csv, ALUNOS, as_of).drop(
        "data_cadastro"
    )
    warehouse = create_working_copy(tables, ["alunos"], target, "register_students")
    inserted = insert_if_absent(warehouse, ALUNOS, candidates, "linha_id", now)
    return inserted.select(
        "id", "linha_id", "nome", "email", "data_nascimento", "data_cadastro"
    )


def insert_reviews_if_absent(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Insert the first delivered review for each enrollment that has none, and return the inserted reviews.

    A review is rejected if its enrollment does not exist or belongs to a different course.
    """
    tables = open_tables(spark, source)
    warehouse = create_working_copy(tables, ["avaliacoes"], target, "insert_reviews")
    tables = tables.updated_by(warehouse)
    reviews = materialize(
        _parse_delivered_rows(tables.linhas_csv, AVALIACOES, defaults.AS_OF)
    )
    enrollments = prune_for_join(
        reviews,
        select_with_join_key(tables.matriculas, "matricula_id", "curso_id"),
        ["matricula_id"],
    )
    candidates = skew_aware_join(
        reviews, enrollments, ["matricula_id", "curso_id"], "left_semi"
    )
    inserted = insert_if_absent(warehouse, AVALIACOES, candidates, "linha_id")
    return inserted.select(
        "matricula_id", "id", "curso_id", "nota", "comentario", "data_avaliacao"
    )


def open_lesson_progress(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Insert a default progress row for each active enrollment and lesson of its course, unless one already exists.

    Returns the inserted rows.
    """
    tables = open_tables(spark, source)
    warehouse = create_working_copy(
        tables, ["progresso_aulas"], target, "open_progress"
    )
    tables = tables.updated_by(warehouse)
    active_enrollments = select_with_join_key(
        tables.matriculas.where(col("status") == ACTIVE), "matricula_id", "curso_id"
    )
    candidates = skew_aware_join(
        active_enrollments, get_course_lessons(tables.modulos, tables.aulas), "curso_id"
    ).select("matricula_id", "aula_id")
    inserted = insert_if_absent(warehouse, PROGRESSO_AULAS, candidates)
    return inserted.select(
        "matricula_id",
        "aula_id",
        "id",
        "concluida",
        "data_conclusao",
        "tempo_assistido_minutos",
    )


def import_course_trees(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Stage delivered courses, modules and lessons with new ids above the stored ones, and return the id mapping.

    Delivered ids are scoped to their delivery, and the first line wins for a duplicate id. A module or lesson is
    imported only if its parent is, and its foreign key is remapped to the parent's new id.
    """
    tables = open_tables(spark, source)
    parent_keys = {CURSOS: None, MODULOS: "curso_id", AULAS: "modulo_id"}
    parsed = parse_lines(
        filter_lines_by_table(tables.linhas_csv, parent_keys),
        defaults.AS_OF,
        parent_keys,
    ).where(size("rules") == 0)
    parsed = materialize(parsed.drop("texto", "recebido_em"))
    warehouse = open_exclusive_warehouse(spark, target, "course_trees")

    staged: dict[str, StoredTable] = {}
    mappings: list[DataFrame] = []
    for table, parent_key in parent_keys.items():
        delivered = select_valid_rows(
            parsed, table, "linha_id", "lote_id"
        ).withColumnRenamed("id", "old_id")
        rows = first_per_key(delivered, ["lote_id", "old_id"], "linha_id")
        if parent_key:
            parents = mappings[-1].select(
                "lote_id", col("old_id").alias(parent_key), "new_id"
            )
            rows = skew_aware_join(rows, parents, ["lote_id", parent_key]).withColumn(
                parent_key, col("new_id")
            )
        rows = number_in_order(
            materialize(rows), "id", "linha_id", after=get_max_id(tables[table.name])
        )
        staged[table.name] = warehouse.stage(
            table.name, rows.select(*table.columns, "linha_id", "lote_id", "old_id")
        )
        mapping = (
            staged[table.name]
            .read(spark)
            .selectExpr(
                "lote_id",
                "linha_id",
                f"'{table.name}' AS tabela",
                "old_id",
                "id AS new_id",
                f"bigint({parent_key or 'NULL'}) AS new_parent_id",
            )
        )
        mappings.append(mapping)
    warehouse.commit(replace=staged)
    return union_all(mappings).drop("lote_id")
