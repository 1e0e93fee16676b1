"""Revenue breakdowns and an audit of payments against the pricing rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    grouping_id,
    least,
    lit,
    trunc,
    when,
)

from courselake.functions.dates import month_label
from courselake.functions.exact import (
    apply_discount,
    percentage,
    integer_divide,
    to_cents,
)
from courselake.operators.frames import select_with_join_key, top_k_per_key
from courselake.operators.joins import skew_aware_join
from courselake.plans.measures import is_paying, revenue_by_course
from courselake.schema import MONEY_TOTAL_TYPE
from courselake.sources.tables import TableSource, open_tables


def revenue_by_category_month(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate paying enrollments, distinct students and revenue by category and month, with all subtotals."""
    tables = open_tables(spark, source)
    categories = select_with_join_key(
        tables.categorias, "categoria_id", categoria="nome"
    )
    courses = skew_aware_join(
        select_with_join_key(tables.cursos, "curso_id", "categoria_id"),
        categories,
        "categoria_id",
    )
    grouping_level = lit(["category_month", "category", "month", "total"])[
        grouping_id().cast("int")
    ]
    return (
        skew_aware_join(tables.matriculas.where(is_paying()), courses, "curso_id")
        .withColumn("month", trunc("data_matricula", "month"))
        .cube("categoria", "month")
        .agg(
            grouping_level.alias("level"),
            count("*").alias("n_enrollments"),
            count_distinct("aluno_id").alias("n_students"),
            F.sum("valor_pago").cast(MONEY_TOTAL_TYPE).alias("faturamento"),
        )
        .select(
            "level",
            "categoria",
            month_label("month").alias("mes"),
            "n_enrollments",
            "n_students",
            "faturamento",
        )
    )


def top_courses_per_category(
    spark: SparkSession, source: TableSource, *, k: int = 3
) -> DataFrame:
    """Return the top ``k`` courses by revenue in each category, with their share of the category's revenue."""
    tables = open_tables(spark, source)
    course_revenue = select_with_join_key(
        tables.cursos, "curso_id", "categoria_id", "titulo"
    ).join(revenue_by_course(tables.matriculas), "curso_id")
    category_totals = course_revenue.groupBy("categoria_id").agg(
        F.sum("receita").alias("total")
    )
    return (
        top_k_per_key(course_revenue, "categoria_id", [desc("receita"), "curso_id"], k)
        .join(
            category_totals.join(
                select_with_join_key(tables.categorias, "categoria_id"), "categoria_id"
            ),
            "categoria_id",
        )
        .withColumn("share_perc", percentage(col("receita"), col("total")))
        .select(
            "categoria_id", "position", "curso_id", "titulo", "receita", "share_perc"
        )
    )


def discount_audit(
    spark: SparkSession, source: TableSource, *, max_discount: int = 20
) -> DataFrame:
    """Validate each payment as the list price less an integer percentage, and infer the smallest matching discount."""
    tables = open_tables(spark, source)
    price, paid = col("preco"), col("valor_pago")
    # The amount never increases with the discount, so there is only one candidate: the smallest discount whose exact
    # amount, in hundredths of a cent, rounds to at most the amount paid. With half-even rounding, the upper bound
    # includes the half cent only when the amount paid is an even number of cents.
    upper_bound = to_cents(paid) * 100 + 50 - to_cents(paid) % 2
    candidate_discount = greatest(
        100 - integer_divide(upper_bound, when(price > 0, to_cents(price))), lit(0)
    )
    matches_payment = apply_discount(price, col("candidate")) == paid
    verdict = (
        when(col("discount_perc").isNotNull(), "ok")
        .when(paid > price, "overpaid")
        .when(paid < apply_discount(price, max_discount), "underpaid")
        .otherwise("odd_amount")
    )
    payments = select_with_join_key(
        tables.matriculas, "matricula_id", "curso_id", "valor_pago"
    )
    return (
        skew_aware_join(
            payments,
            select_with_join_key(tables.cursos, "curso_id", "preco"),
            "curso_id",
        )
        .withColumn(
            "candidate", least(candidate_discount, lit(max_discount)).cast("int")
        )
        .select(
            "matricula_id",
            "preco",
            "valor_pago",
            when(matches_payment, col("candidate")).alias("discount_perc"),
        )
        .withColumn("verdict", verdict)
    )
