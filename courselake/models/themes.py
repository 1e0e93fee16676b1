"""Extract themes from review comments and measure their association with low ratings."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lit,
    lower,
    max_by,
    posexplode,
    spark_partition_id,
    split,
    struct,
    trim,
    when,
)

from courselake.functions.exact import rounded_ratio
from courselake.functions.text import words
from courselake.operators.frames import with_column_evaluated_once, select_with_join_key
from courselake.operators.joins import skew_aware_join
from courselake.operators.ordered import OrderedWindow
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables

# Portuguese articles and other function words that typically precede a noun.
ARTICLES = ("o", "a", "os", "as")
OF_PREPOSITIONS = ("de", "do", "da", "dos", "das")
DETERMINERS = (
    *ARTICLES,
    *OF_PREPOSITIONS,
    *"no na nos nas ao aos um uma pelo pela meu minha sem".split(),
)
# Adverbs and conjunctions missing from Spark's Portuguese stop word list.
EXTRA_STOP_WORDS = (
    "é",
    "nunca",
    "sempre",
    "ainda",
    "bem",
    "mal",
    "quase",
    "pouco",
    "bastante",
    "tão",
    "porém",
    "tudo",
)
# Minimum share of a noun's occurrences with the same continuation to form a compound theme, like "projeto final" or "ordem das aulas".
COMPOUND_SHARE = 0.8

_CLAUSE_BREAK_PATTERN = r"[.,;:!?\n]+|\s(?:mas|porém)\s|\se\s+(?=d?[oa]s?\s)"
_CLAUSE_COLUMNS = ["id", "curso_id", "nota", "clause_number"]


def review_themes(
    spark: SparkSession,
    source: TableSource,
    *,
    min_reviews: int = 2,
    low_rating: int = 2,
) -> DataFrame:
    """Extract recurring themes from review comments and rank them by their contribution to each course's low ratings.

    All comments are processed in full. A clause's theme is its subject, as in "o áudio falha". Without a leading subject,
    as in "não gostei do áudio", it is the term that other comments most often use as a subject, with ties broken by noun
    frequency, then total frequency. A theme is recurring if at least ``min_reviews`` reviews have it, at any data size.

    Returns one row per course and theme. ``excess_low`` is the number of the theme's reviews rated ``low_rating`` or
    less, minus the number expected from all of the course's commented reviews. ``position`` 1 has the largest excess.
    ``example`` is a clause on the theme from its lowest-rated review.
    """
    tables = open_tables(spark, source)
    reviews = tables.avaliacoes.where(trim("comentario") != "")
    is_low = col("nota") <= low_rating
    exploded_clauses = posexplode(
        split(lower("comentario"), _CLAUSE_BREAK_PATTERN)
    ).alias("clause_number", "clause")
    clauses = reviews.select("id", "curso_id", "nota", exploded_clauses).withColumn(
        "clause", trim("clause")
    )
    mentions = _extract_theme_mentions(materialize(_extract_terms(clauses))).join(
        clauses, _CLAUSE_COLUMNS
    )
    themes_by_review = materialize(
        mentions.groupBy("id", "curso_id", "nota", "theme").agg(
            F.min("clause").alias("clause")
        )
    )
    recurring_themes = materialize(
        themes_by_review.groupBy("theme").count().where(col("count") >= min_reviews)
    )

    baselines = reviews.groupBy("curso_id").agg(
        avg(is_low.cast("int")).alias("low_share")
    )
    theme_stats = materialize(
        skew_aware_join(themes_by_review, recurring_themes, "theme", "left_semi")
        .groupBy("curso_id", "theme")
        .agg(
            count("*").alias("n_reviews"),
            count_if(is_low).alias("n_low"),
            rounded_ratio(F.sum("nota"), count("*")).alias("mean_rating"),
            F.min(struct("nota", "clause"))["clause"].alias("example"),
        )
    )
    courses = select_with_join_key(tables.cursos, "curso_id", "titulo").join(
        baselines, "curso_id"
    )
    scored = skew_aware_join(theme_stats, courses, "curso_id").withColumn(
        "excess_low", expr("n_low - n_reviews * low_share")
    )
    sort_order = [desc("excess_low"), "mean_rating", "theme"]
    window = OrderedWindow("curso_id", sort_order, chunk=spark_partition_id())
    ranked = window.running(
        scored.repartitionByRange("curso_id", *sort_order), position=(F.sum, lit(1))
    )
    metric_cols = ["n_reviews", "n_low", "mean_rating", "excess_low"]
    return ranked.select(
        "curso_id",
        "titulo",
        col("position").cast("int"),
        "theme",
        *metric_cols,
        "example",
    )


def _extract_terms(clauses: DataFrame) -> DataFrame:
    """Return one row per token that is not a stop word, with subject and noun flags and its continuation."""
    stop_words = (
        *StopWordsRemover.loadDefaultStopWords("portuguese"),
        *EXTRA_STOP_WORDS,
    )
    prev_word = "get(words, place - 1)"
    next_word = "get(words, place + 1)"
    tokenized = with_column_evaluated_once(clauses, "words", words(col("clause")))
    return (
        tokenized.select(
            *_CLAUSE_COLUMNS, "words", posexplode("words").alias("place", "term")
        )
        .where(~col("term").isin(*stop_words))
        .selectExpr(
            *_CLAUSE_COLUMNS,
            "place",
            "term",
            f"place = 1 AND {prev_word} IN {ARTICLES} AS is_subject",
            f"place > 0 AND {prev_word} IN {DETERMINERS} AS is_noun",
            f"""CASE WHEN {next_word} IN {OF_PREPOSITIONS} THEN {next_word} || ' ' || get(words, place + 2)
                     WHEN {next_word} NOT IN {stop_words} THEN {next_word} END AS sequel""",
        )
    )


def _extract_theme_mentions(terms: DataFrame) -> DataFrame:
    """Return the ``theme`` of each clause's top-ranked term, and of any other term in it that is usually a subject."""
    phrase_counts = terms.groupBy("term", "sequel").agg(
        count("*").alias("n"),
        count_if("is_subject").alias("n_subject"),
        count_if("is_noun").alias("n_noun"),
    )
    top_phrase = F.max(struct("n", "sequel"))
    theme = concat_ws(
        " ",
        "term",
        when(top_phrase["n"] >= COMPOUND_SHARE * F.sum("n"), top_phrase["sequel"]),
    )
    totals = (F.sum(name).alias(name) for name in ("n", "n_subject", "n_noun"))
    enriched_terms = skew_aware_join(
        terms,
        materialize(phrase_counts.groupBy("term").agg(theme.alias("theme"), *totals)),
        "term",
    )
    priority = struct("is_subject", "n_subject", "n_noun", "n", -col("place"))
    primary_themes = enriched_terms.groupBy(_CLAUSE_COLUMNS).agg(
        max_by("theme", priority).alias("theme")
    )
    return primary_themes.union(
        enriched_terms.where("NOT is_subject AND 2 * n_subject > n").select(
            primary_themes.columns
        )
    )
