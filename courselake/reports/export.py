"""Run all standard reports and export them to files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake import defaults
from courselake.concurrency import run_concurrently
from courselake.operators.frames import union_all
from courselake.reports import courses, instructors, revenue, students
from courselake.sources import csv_files
from courselake.sources.editions import Edition
from courselake.sources.scratch import checkpoint
from courselake.sources.tables import TableSource, TableRegistry, open_tables
from courselake.sources.warehouse import Warehouse, open_warehouse

Reports = dict[str, Callable[[SparkSession, TableSource], DataFrame]]

FORMATS = ("csv", "parquet")
CURRENT_EXPORT_KEY = "reports_edition"


def build_standard_reports(curso_id: int, titulo: str, as_of: date) -> Reports:
    """Return the 18 standard report functions keyed by name, with their parameters bound."""
    return {
        "course_catalog": courses.course_catalog,
        "roster_by_course": partial(students.roster_by_course, curso_id=curso_id),
        "roster_by_title": partial(students.roster_by_title, titulo=titulo),
        "course_syllabus": partial(courses.course_syllabus, curso_id=curso_id),
        "course_ratings": courses.course_ratings,
        "students_per_course": courses.students_per_course,
        "revenue_by_category": revenue.revenue_by_category,
        "most_active_course": courses.most_active_course,
        "enrollment_completion": students.enrollment_completion,
        "course_summary": partial(courses.course_summary, curso_id=curso_id),
        "instructor_summary": instructors.instructor_summary,
        "top_revenue_courses": revenue.top_revenue_courses,
        "students_without_recent_completion": partial(
            students.students_without_recent_completion, as_of=as_of
        ),
        "dashboard": revenue.dashboard,
        "low_completion_courses": courses.low_completion_courses,
        "top_rated_instructors": instructors.top_rated_instructors,
        "popular_categories": courses.popular_categories,
        "monthly_enrollments": partial(students.monthly_enrollments, as_of=as_of),
    }


def get_current_export_path(spark: SparkSession, target: str) -> str:
    """Return the directory of the latest export to ``target``, laid out as ``<report>/<format>/``."""
    return Warehouse(spark, target).marks[CURRENT_EXPORT_KEY]


def export_reports(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    formats: Sequence[str] = FORMATS,
    curso_id: int = defaults.STARTER_COURSE_ID,
    titulo: str = defaults.TITLE_SEARCH,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Export all 18 reports in each format and return the row count read back from each output.

    Reading a report's files in name order preserves its sort order. Each run writes a full new version, and
    ``get_current_export_path`` points to it only once it is complete. If no report changed, only the previous version
    is kept.
    """
    warehouse = open_warehouse(spark, target, "reports")
    reports = build_standard_reports(curso_id, titulo, as_of)
    outputs = publish_reports(open_tables(spark, source), warehouse, reports, formats)

    # Seed every output with a zero count so that empty outputs appear in the result.
    zero_counts_df = spark.sql(
        f"VALUES {', '.join(str((*output, 0)) for output in outputs)} AS saved(report, format, n)"
    )
    unit_count_dfs = (
        df.selectExpr(f"'{name}' AS report", f"'{file_format}' AS format", "1 AS n")
        for (name, file_format), df in outputs.items()
    )
    return (
        union_all([zero_counts_df, *unit_count_dfs])
        .groupBy("report", "format")
        .agg(F.sum("n").alias("n_rows"))
    )


def publish_reports(
    tables: TableRegistry,
    warehouse: Warehouse,
    reports: Reports,
    formats: Sequence[str],
) -> dict[tuple[str, str], DataFrame]:
    """Compute each report once, publish it in each format, and return the published data keyed by (report, format)."""
    if not formats or set(formats) - set(FORMATS):
        raise ValueError(f"Choose formats from {FORMATS}, not {list(formats)}.")
    spark = tables.spark
    export_version = Edition(warehouse, CURRENT_EXPORT_KEY)

    def write_report(name: str) -> DataFrame:
        df = checkpoint(reports[name](spark, tables))
        if "csv" in formats:
            csv_files.write_csv_export(df, f"{export_version.folder}/{name}/csv")
        if "parquet" in formats:
            df.write.parquet(f"{export_version.folder}/{name}/parquet")
        return df

    def read_report(name: str, file_format: str) -> DataFrame:
        path = f"{export_dir}/{name}/{file_format}"
        schema = report_dfs[name].schema
        return (
            csv_files.read_export(spark, path, schema)
            if file_format == "csv"
            else spark.read.schema(schema).parquet(path)
        )

    report_dfs = run_concurrently(spark, write_report, reports)
    export_dir = export_version.publish(
        {
            f"{name} as {' and '.join(sorted(formats))}": df
            for name, df in report_dfs.items()
        }
    )
    return {
        (name, file_format): read_report(name, file_format)
        for name in reports
        for file_format in formats
    }
