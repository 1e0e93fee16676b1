"""Deletes that enforce the schema's foreign keys, with ON DELETE CASCADE and ON DELETE RESTRICT semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from courselake.concurrency import run_concurrently
from courselake.operators.frames import empty_frame, select_with_join_key, union_all
from courselake.operators.joins import skew_aware_join
from courselake.operators.sizes import broadcast_if_small
from courselake.operators.task_sizes import tasks_sized_for
from courselake.schema import (
    CANCELLED,
    CASCADE,
    RESTRICT,
    STORED_TABLES,
    get_child_tables,
)
from courselake.sources.ranges import stage_row_replacement
from courselake.sources.scratch import materialize
from courselake.sources.tables import (
    TableSource,
    TableRegistry,
    open_tables,
    create_working_copy,
)
from courselake.sources.warehouse import StoredTable, Warehouse, open_warehouse

REQUEST_SCHEMA = "request int, table_name string, row_id bigint"


class DeleteRestrictedError(Exception):
    """Raised when other rows still reference the rows to delete. ``blockers`` lists them as ``(table_name, row_id)``."""

    def __init__(self, table: str, blockers: DataFrame):
        super().__init__(f"Other rows still depend on the rows to delete from {table}.")
        self.blockers = blockers


def find_blocking_rows(t: TableRegistry, table_name: str, ids: DataFrame) -> DataFrame:
    """Return ``(table_name, row_id)`` for the rows that reference these ids through a RESTRICT foreign key."""
    blockers = [
        skew_aware_join(
            t[child.name], select_with_join_key(ids, fk.column), fk.column, "left_semi"
        ).select(lit(child.name).alias("table_name"), col("id").alias("row_id"))
        for child, fk in get_child_tables(table_name, RESTRICT)
    ]
    return (
        union_all(blockers)
        if blockers
        else empty_frame(t.spark, "table_name string, row_id bigint")
    )


def delete_rows(
    t: TableRegistry, table_name: str, rows: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Delete rows from a table, cascade to their descendants, and commit the affected tables to ``warehouse``.

    Returns ``(table_name, row_id, root_id)`` for every deleted row, where the root is the requested row that caused it.
    Raises ``DeleteRestrictedError``, before anything is written, if any row blocks any part of the request.
    """
    requested = materialize(rows.select("id", col("id").alias("root_id")))
    blockers = find_blocking_rows(t, table_name, requested)
    if not blockers.isEmpty():
        raise DeleteRestrictedError(table_name, blockers)

    deleted = {table_name: requested}
    for parent in STORED_TABLES:
        for child, fk in get_child_tables(parent, CASCADE) if parent in deleted else ():
            with tasks_sized_for([t[child.name]]):
                cascaded = skew_aware_join(
                    t[child.name],
                    select_with_join_key(deleted[parent], fk.column, "root_id"),
                    fk.column,
                )
                deleted[child.name] = materialize(cascaded.select("id", "root_id"))

    def stage_table(table: str) -> StoredTable:
        return stage_row_replacement(warehouse, STORED_TABLES[table], deleted[table])

    with warehouse.one_commit():
        warehouse.commit(replace={table: t.contents[table] for table in deleted})
        warehouse.commit(replace=run_concurrently(t.spark, stage_table, deleted))
    return union_all(
        ids.selectExpr(f"'{table}' AS table_name", "id AS row_id", "root_id")
        for table, ids in deleted.items()
    )


def delete_named_rows(
    spark: SparkSession,
    source: TableSource,
    *,
    requests: DataFrame | str,
    target: str | None = None,
) -> DataFrame:
    """Delete user-specified rows from any of the nine tables, and return the effects of each request.

    ``requests`` is a DataFrame, or a CSV file with a header, of ``request, table_name, row_id``. Each request targets
    one table. Requests run sequentially by request number, each sees the results of earlier ones, and each is atomic.
    A row's ``effect`` is ``deleted`` for requested rows and their descendants, ``blocks`` for rows that caused the
    request to fail, or ``not_found`` for a requested id that does not exist.
    """
    if isinstance(requests, str):
        requests = spark.read.csv(
            requests, REQUEST_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
        )
    requests = materialize(
        requests.selectExpr("request", "table_name", "bigint(row_id) AS id").distinct()
    )
    steps = (
        requests.select("request", "table_name").distinct().orderBy("request").collect()
    )
    if len(dict(steps)) < len(steps) or any(
        request_id is None or name not in STORED_TABLES for request_id, name in steps
    ):
        raise ValueError(
            f"Each request needs a number and exactly one of the tables {list(STORED_TABLES)}."
        )

    warehouse = create_working_copy(
        open_tables(spark, source), STORED_TABLES, target, "delete_named_rows"
    )
    with tasks_sized_for(warehouse.read(name) for name in STORED_TABLES):
        return materialize(_run_delete_requests(warehouse, requests, steps))


def _run_delete_requests(
    warehouse: Warehouse, requests: DataFrame, steps: Iterable[tuple[int, str]]
) -> DataFrame:
    spark = warehouse.spark
    effects = [empty_frame(spark, f"{REQUEST_SCHEMA}, effect string")]
    for request_id, table_name in steps:
        t = open_tables(spark, warehouse)
        requested = requests.where(col("request") == request_id)
        existing_ids = materialize(
            t[table_name]
            .select("id")
            .join(broadcast_if_small(requested), "id", "left_semi")
        )
        outcomes = {
            "not_found": requested.join(
                existing_ids, "id", "left_anti"
            ).withColumnRenamed("id", "row_id")
        }
        try:
            outcomes["deleted"] = delete_rows(t, table_name, existing_ids, warehouse)
        except DeleteRestrictedError as error:
            outcomes["blocks"] = error.blockers
        effects += [
            df.selectExpr(
                f"int({request_id}) AS request",
                "table_name",
                "row_id",
                f"'{effect}' AS effect",
            )
            for effect, df in outcomes.items()
        ]
    return union_all(effects)


def delete_blockers(spark: SparkSession, source: TableSource) -> DataFrame:
    """List the categories, instructors, students and courses that cannot be deleted, with their blocking children."""
    t = open_tables(spark, source)
    return union_all(
        t[child.name]
        .groupBy(col(fk.column).alias("parent_id"))
        .agg(count("*").alias("n_children"), F.min("id").alias("first_child_id"))
        .join(select_with_join_key(t[parent], "parent_id"), "parent_id", "left_semi")
        .selectExpr(
            f"'{parent}' AS parent_table",
            "parent_id",
            f"'{child.name}' AS child_table",
            "n_children",
            "first_child_id",
        )
        for parent in STORED_TABLES
        for child, fk in get_child_tables(parent, RESTRICT)
    )


def advanced_courses(t: TableRegistry) -> DataFrame:
    return t.cursos.where("nivel = 'avancado'")


def unused_courses(t: TableRegistry) -> DataFrame:
    """Return the courses that are not referenced by any enrollment or review."""
    referenced_ids = union_all(
        df.select(col("curso_id").alias("id")) for df in (t.matriculas, t.avaliacoes)
    )
    return t.cursos.join(referenced_ids.distinct(), "id", "left_anti")


COURSE_DELETE_SELECTORS: Mapping[str, Callable[[TableRegistry], DataFrame]] = {
    "advanced": advanced_courses,
    "unused": unused_courses,
}


def delete_courses_cascade(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    requests: Mapping[
        str, Callable[[TableRegistry], DataFrame]
    ] = COURSE_DELETE_SELECTORS,
) -> DataFrame:
    """Delete sets of courses with their modules, lessons and progress, unless an enrollment or review blocks the set.

    Each request is evaluated independently against the source. An accepted request writes the four updated tables to
    ``target/<request>`` and reports the removed rows as ``deleted``. A rejected request writes nothing and reports the
    blocking rows as ``blocks``.
    """
    t = open_tables(spark, source)

    def run_request(request: str) -> DataFrame:
        warehouse = open_warehouse(
            spark, target and f"{target}/{request}", "delete_courses"
        )
        try:
            df, effect = (
                delete_rows(t, "cursos", requests[request](t), warehouse),
                "deleted",
            )
        except DeleteRestrictedError as error:
            df, effect = error.blockers, "blocks"
        return df.select(
            lit(request).alias("request"),
            "table_name",
            "row_id",
            lit(effect).alias("effect"),
        )

    return union_all(run_concurrently(spark, run_request, requests).values())


def delete_enrollments_cascade(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    before: date = date(2024, 1, 1),
) -> DataFrame:
    """Purge and list the cancelled enrollments that began before a date, with their progress and reviews."""
    table_names = ["matriculas", "progresso_aulas", "avaliacoes"]
    warehouse = create_working_copy(
        open_tables(spark, source), table_names, target, "delete_enrollments"
    )
    t = open_tables(spark, warehouse)
    stale = t.matriculas.where(
        (col("status") == CANCELLED) & (col("data_matricula") < before)
    )
    return delete_rows(t, "matriculas", stale, warehouse).withColumnRenamed(
        "root_id", "matricula_id"
    )
