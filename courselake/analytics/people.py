"""Fuzzy name search and entity resolution for student accounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    concat_ws,
    contains,
    count,
    lit,
    lower,
    posexplode,
    size,
    trim,
    when,
)

from courselake import defaults
from courselake.functions.exact import decimal_literal
from courselake.functions.text import normalize_email, normalize_name, trigrams
from courselake.operators.frames import with_column_evaluated_once, union_all
from courselake.operators.graphs import connected_components
from courselake.operators.joins import skew_aware_join
from courselake.schema import MIN_BIRTH_DATE
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables


def search_names(
    spark: SparkSession,
    source: TableSource,
    *,
    text: str = defaults.NAME_SEARCH,
    threshold: Decimal = Decimal("0.3"),
) -> DataFrame:
    """Find students, instructors and categories whose name fuzzy-matches ``text``.

    Uses the Jaccard similarity of trigram sets, which ignores case, word order and spacing.
    """
    tables = open_tables(spark, source)
    table_names = ("alunos", "instrutores", "categorias")
    names = union_all(
        tables[table].selectExpr(f"'{table}' AS table_name", "id", "nome")
        for table in table_names
    )
    query_trigrams = trigrams(lit(text))
    # A name can only share trigrams that it contains as substrings. This upper bound prunes most names cheaply.
    lowercased = with_column_evaluated_once(names, "lowered", lower("nome"))
    max_overlap = size(
        F.filter(
            query_trigrams, lambda trigram: contains(col("lowered"), trim(trigram))
        )
    )
    candidates = lowercased.where(
        max_overlap >= ceil(decimal_literal(threshold) * size(query_trigrams))
    )
    scored = with_column_evaluated_once(candidates, "pieces", trigrams(col("nome")))
    scored = with_column_evaluated_once(
        scored, "n_shared", size(array_intersect("pieces", query_trigrams))
    )
    union_size = size("pieces") + size(query_trigrams) - col("n_shared")
    matches = scored.where(
        (size("pieces") > 0)
        & (col("n_shared") >= decimal_literal(threshold) * union_size)
    )
    return matches.select(
        *names.columns, (col("n_shared") / union_size).alias("similarity")
    )


def duplicate_student_groups(spark: SparkSession, source: TableSource) -> DataFrame:
    """Assign every student to a group of duplicate accounts, identified by the group's lowest id.

    Accounts match on normalized email, or on normalized name and known birth date. Matches are transitive.
    """
    students = open_tables(spark, source).alunos
    duplicates = find_duplicate_accounts(students)
    group_sizes = duplicates.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    group_members = union_all(
        [
            skew_aware_join(duplicates, group_sizes, "group_id"),
            group_sizes.withColumn("id", col("group_id")),
        ]
    )
    return students.join(group_members, "id", "left").selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_duplicate_accounts(students: DataFrame) -> DataFrame:
    """Return ``(id, group_id)`` for each duplicate account, excluding the lowest id in each group."""
    birth_date = col("data_nascimento").cast("string")
    name_birth_key = when(
        birth_date != MIN_BIRTH_DATE,
        concat_ws(" ", birth_date, normalize_name(col("nome"))),
    )
    match_keys = array(normalize_email(col("email")), name_birth_key)
    account_keys = students.select(
        "id", posexplode(match_keys).alias("kind", "clue")
    ).dropna()

    # Linking each account to the lowest id with the same match key gives the same components as linking all pairs.
    shared_keys = (
        account_keys.groupBy("kind", "clue")
        .agg(F.min("id").alias("b"), count("*").alias("n"))
        .where("n > 1")
    )
    edges = skew_aware_join(
        account_keys, materialize(shared_keys), ["kind", "clue"]
    ).select(col("id").alias("a"), "b")
    return connected_components(edges).toDF("id", "group_id")
