"""Populate a warehouse with all nine synthetic tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from courselake.concurrency import run_concurrently
from courselake.defaults import AS_OF, SEED
from courselake.loading.inserts import filter_new_rows
from courselake.loading.reset import empty_warehouse_tables, empty_tables
from courselake.operators.frames import row_counts
from courselake.operators.numbering import get_max_id
from courselake.operators.task_sizes import small_tasks
from courselake.quality.audits import audit_stored_tables
from courselake.schema import CATEGORIAS, STORED_TABLES
from courselake.sources.tables import TableSource, TableRegistry, open_tables
from courselake.sources.warehouse import StoredTable, Warehouse, open_warehouse
from courselake.synthetic.generator import (
    LESSONS_PER_MODULE,
    LESSONS_STARTED,
    MODULES_PER_COURSE,
    DataGenerator,
)


class DataValidationError(Exception):
    """Validation failed and nothing was published. ``violations`` holds ``(table_name, row_id, rule)`` rows."""

    def __init__(self, violations: DataFrame):
        super().__init__(
            f"Nothing was published, because rows break rules, such as {violations.first()}."
        )
        self.violations = violations


@dataclass(frozen=True)
class DatasetSizes:
    categories: int
    instructors: int
    courses: int
    students: int
    enrollments: int
    modules: tuple[int, int] = MODULES_PER_COURSE
    lessons: tuple[int, int] = LESSONS_PER_MODULE

    @property
    def most_rows(self) -> int:
        """Upper bound on the number of rows generated for any single table."""
        max_lessons = self.courses * max(self.modules) * max(self.lessons)
        return max(
            self.instructors,
            self.students,
            self.courses,
            max_lessons,
            self.enrollments * max(LESSONS_STARTED),
        )


def populate(
    warehouse: Warehouse, generator: DataGenerator, sizes: DatasetSizes, reset: bool
) -> DataFrame:
    """Append a synthetic dataset to the warehouse or, with ``reset``, overwrite its tables and restart ids at 1.

    Uses write-audit-publish: new rows are staged, the resulting tables are audited against every rule, and all nine are
    then published in one commit. Returns ``(table_name, n_rows, n_violations)`` for the published tables.
    """
    spark = warehouse.spark
    existing = empty_tables() | (
        {}
        if reset
        else {
            name: warehouse.tables[name] for name in STORED_TABLES if name in warehouse
        }
    )
    with small_tasks(spark, sizes.most_rows):
        staged = _stage_tables(
            warehouse, generator, sizes, TableRegistry(spark, existing)
        )
    combined = {
        name: StoredTable(table.ddl, existing[name].paths + staged[name].paths)
        for name, table in STORED_TABLES.items()
    }

    violations_df = audit_stored_tables(
        spark, TableRegistry(spark, combined), as_of=generator.as_of
    )
    if not violations_df.isEmpty():
        warehouse.discard_staged()
        raise DataValidationError(violations_df)
    warehouse.commit(
        replace=empty_warehouse_tables(warehouse) | combined if reset else combined
    )

    violation_counts_df = violations_df.groupBy("table_name").agg(
        count_distinct("row_id").alias("n_violations")
    )
    return (
        row_counts({name: warehouse.read(name) for name in STORED_TABLES})
        .join(violation_counts_df, "table_name", "left")
        .fillna(0)
    )


def _stage_tables(
    warehouse: Warehouse,
    generator: DataGenerator,
    sizes: DatasetSizes,
    existing: TableRegistry,
) -> dict[str, StoredTable]:
    """Stage the new rows in dependency order, so that child tables are generated from their parents' staged files."""
    spark = warehouse.spark
    max_ids = {
        name: get_max_id(existing[name]) if existing.contents[name].paths else 0
        for name in STORED_TABLES
    }
    staged: dict[str, StoredTable] = {}

    def stage(**dfs: DataFrame) -> TableRegistry:
        staged.update(
            run_concurrently(
                spark,
                lambda name: warehouse.stage(
                    name, dfs[name].select(STORED_TABLES[name].columns)
                ),
                dfs,
            )
        )
        return TableRegistry(spark, staged)

    categories_df = generator.categories(sizes.categories).withColumn(
        "id", col("id") + max_ids["categorias"]
    )
    new_tables = stage(
        categorias=filter_new_rows(categories_df, existing.categorias, CATEGORIAS),
        instrutores=generator.instructors(sizes.instructors, max_ids["instrutores"]),
        alunos=generator.students(sizes.students, max_ids["alunos"]),
    )
    all_categories_df = existing.categorias.union(new_tables.categorias)
    new_tables = stage(
        cursos=generator.courses(
            all_categories_df, new_tables.instrutores, sizes.courses, max_ids["cursos"]
        )
    )
    modules_df = generator.modules(new_tables.cursos, sizes.modules, max_ids["modulos"])
    new_tables = stage(
        modulos=modules_df,
        aulas=generator.lessons(
            modules_df, sizes.lessons, max_ids["aulas"], max_ids["modulos"]
        ),
        matriculas=generator.enrollments(
            new_tables.alunos,
            new_tables.cursos,
            sizes.enrollments,
            max_ids["matriculas"],
        ),
    )
    id_offset = (col("matricula_id") - max_ids["matriculas"] - 1) * max(
        LESSONS_STARTED
    ) + max_ids["progresso_aulas"]
    progress_df = generator.progress(
        new_tables.matriculas, new_tables.modulos, new_tables.aulas
    )
    stage(
        progresso_aulas=progress_df.withColumn("id", id_offset + col("pick") + 1),
        avaliacoes=generator.reviews(new_tables.matriculas, existing.avaliacoes),
    )
    return staged


def populate_dataset(
    spark: SparkSession,
    source: TableSource | None = None,
    *,
    target: str | None = None,
    reset: bool = False,
    seed: int = SEED,
    as_of: date = AS_OF,
    categories: int = 6,
    instructors: int | None = None,
    courses: int | None = None,
    students: int | None = None,
    enrollments: int | None = None,
    modules: tuple[int, int] = MODULES_PER_COURSE,
    lessons: tuple[int, int] = LESSONS_PER_MODULE,
) -> DataFrame:
    """Atomically populate all nine tables at ``target`` with valid synthetic rows and return their row counts.

    Omitted sizes default to the row count of the matching source table, or to a small demo size if there is no source.
    ``modules`` and ``lessons`` are ``(min, max)`` counts per course and per module, respectively. Without ``reset``,
    the new rows are appended to the existing ones.
    """

    def resolve_size(requested: int | None, table_name: str, default: int) -> int:
        if requested is not None:
            return requested
        return (
            default
            if source is None
            else open_tables(spark, source)[table_name].count()
        )

    sizes = DatasetSizes(
        categories,
        resolve_size(instructors, "instrutores", 10),
        resolve_size(courses, "cursos", 20),
        resolve_size(students, "alunos", 30),
        resolve_size(enrollments, "matriculas", 80),
        modules,
        lessons,
    )
    return populate(
        open_warehouse(spark, target, "populate"),
        DataGenerator(spark, seed, as_of),
        sizes,
        reset,
    )
