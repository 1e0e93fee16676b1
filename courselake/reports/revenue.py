"""Revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from courselake.operators.frames import select_with_join_key, combine_single_rows
from courselake.operators.joins import skew_aware_join
from courselake.plans.measures import count_status, total_revenue, revenue_by_course
from courselake.schema import ACTIVE, MONEY_TOTAL_TYPE
from courselake.sources.tables import TableSource, open_tables


def revenue_by_category(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the revenue of each category with at least one paying enrollment, highest first."""
    tables = open_tables(spark, source)
    course_revenue_df = select_with_join_key(
        tables.cursos, "curso_id", "categoria_id"
    ).join(revenue_by_course(tables.matriculas), "curso_id")
    return (
        skew_aware_join(
            course_revenue_df,
            select_with_join_key(tables.categorias, "categoria_id", categoria="nome"),
            "categoria_id",
        )
        .groupBy("categoria")
        .agg(F.sum("receita").cast(MONEY_TOTAL_TYPE).alias("faturamento"))
        .orderBy(desc("faturamento"), "categoria")
    )


def top_revenue_courses(
    spark: SparkSession, source: TableSource, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` course titles by revenue. Courses with identical titles are aggregated together."""
    tables = open_tables(spark, source)
    return (
        select_with_join_key(tables.cursos, "curso_id", "titulo")
        .join(revenue_by_course(tables.matriculas), "curso_id")
        .groupBy("titulo")
        .agg(F.sum("receita").cast(MONEY_TOTAL_TYPE).alias("receita"))
        .orderBy(desc("receita"), "titulo")
        .limit(k)
    )


def dashboard(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return a single row with the student, course and active enrollment counts and the total revenue."""
    tables = open_tables(spark, source)
    return combine_single_rows(
        tables.alunos.agg(count("*").alias("total_alunos")),
        tables.cursos.agg(count("*").alias("total_cursos")),
        tables.matriculas.agg(
            count_status(ACTIVE).alias("matriculas_ativas"),
            total_revenue().alias("receita_total"),
        ),
    )
