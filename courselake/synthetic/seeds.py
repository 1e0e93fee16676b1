"""Generate single synthetic tables consistent with the existing data. ``n`` defaults to the source table's row count."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courselake.defaults import AS_OF, SEED
from courselake.sources.tables import TableSource, open_tables
from courselake.synthetic.generator import (
    LESSONS_PER_MODULE,
    MODULES_PER_COURSE,
    DataGenerator,
)


def resolve_row_count(df: DataFrame, n: int | None) -> int:
    return df.count() if n is None else n


def seed_instructors(
    spark: SparkSession, source: TableSource, *, n: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate instructors with synthetic names and unique, valid emails."""
    return DataGenerator(spark, seed).instructors(
        resolve_row_count(open_tables(spark, source).instrutores, n)
    )


def seed_students(
    spark: SparkSession,
    source: TableSource,
    *,
    n: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate students aged 18 to 45 who signed up in the last two years, with unique, valid emails."""
    return DataGenerator(spark, seed, as_of).students(
        resolve_row_count(open_tables(spark, source).alunos, n)
    )


def seed_courses(
    spark: SparkSession,
    source: TableSource,
    *,
    n: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate courses distributed uniformly across the existing categories and instructors."""
    tables = open_tables(spark, source)
    return DataGenerator(spark, seed, as_of).courses(
        tables.categorias, tables.instrutores, resolve_row_count(tables.cursos, n)
    )


def seed_curriculum(
    spark: SparkSession,
    source: TableSource,
    *,
    modules: tuple[int, int] = MODULES_PER_COURSE,
    lessons: tuple[int, int] = LESSONS_PER_MODULE,
    seed: int = SEED,
) -> DataFrame:
    """Generate modules and lessons for every existing course, with one row per lesson."""
    generator = DataGenerator(spark, seed)
    return generator.lessons(
        generator.modules(open_tables(spark, source).cursos, modules), lessons
    ).selectExpr(
        "modulo.curso_id",
        "modulo.ordem AS ordem_modulo",
        "ordem AS ordem_aula",
        "modulo_id",
        "id AS aula_id",
        "modulo.titulo AS modulo",
        "titulo AS aula",
        "duracao_minutos",
        "tipo",
    )


def seed_enrollments(
    spark: SparkSession,
    source: TableSource,
    *,
    n: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate enrollments for distinct pairs of existing students and courses, at 0 to 20% off the list price."""
    tables = open_tables(spark, source)
    return DataGenerator(spark, seed, as_of).enrollments(
        tables.alunos, tables.cursos, resolve_row_count(tables.matriculas, n)
    )


def seed_progress(
    spark: SparkSession, source: TableSource, *, seed: int = SEED
) -> DataFrame:
    """Generate progress for every existing enrollment on 3 to 10 lessons of its course."""
    tables = open_tables(spark, source)
    return (
        DataGenerator(spark, seed)
        .progress(tables.matriculas, tables.modulos, tables.aulas)
        .drop("pick")
    )


def seed_reviews(
    spark: SparkSession, source: TableSource, *, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate a review for every completed enrollment that does not have one."""
    tables = open_tables(spark, source)
    reviews = DataGenerator(spark, seed, as_of).reviews(
        tables.matriculas, tables.avaliacoes
    )
    return reviews.select(
        "matricula_id", "id", "curso_id", "nota", "comentario", "data_avaliacao"
    )
