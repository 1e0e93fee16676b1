"""Check the physical plan properties that determine whether a job scales to 1000x the data volume."""

import re

import pytest

from courselake.jobs import JOBS
from tests.support import get_executed_plan, records_moved, settings

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window .*\n.*Sort .*\n.*SinglePartition"
)
JOBS_WITH_EXTRA_INPUTS = "sync_with_database ingest_csv_folder delete_named_rows dump_tables restore_tables".split()
PLAN_CHECKED_JOBS = [name for name in JOBS if name not in JOBS_WITH_EXTRA_INPUTS]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_table_scans(df, table):
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("roster_by_course", "matriculas", "EqualTo(curso_id,1)"),
        ("revenue_by_category", "matriculas", "Not(EqualTo(status,cancelada))"),
        (
            "monthly_enrollments",
            "matriculas",
            "GreaterThanOrEqual(data_matricula,2024-01-01)",
        ),
        (
            "students_without_recent_completion",
            "matriculas",
            "GreaterThanOrEqual(data_conclusao,2024-02-29)",
        ),
        ("enrollment_completion", "progresso_aulas", "EqualTo(concluida,true)"),
        ("check_email_format", "linhas_csv", "In(tabela, [alunos,instrutores])"),
    ],
)
def test_predicates_are_pushed_down_to_single_table_scan(
    spark, small, name, table, pushed
):
    (scan,) = find_table_scans(JOBS[name](spark, small), table)
    assert pushed in scan


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("dashboard", "matriculas", "status:string,valor_pago:decimal(10,2)"),
        ("dashboard", "alunos", ""),
        (
            "audit_watch_time",
            "progresso_aulas",
            "id:bigint,aula_id:bigint,tempo_assistido_minutos:int",
        ),
    ],
)
def test_columns_are_pruned_even_with_salting(
    spark, small, as_if_large, name, table, columns
):
    (scan,) = find_table_scans(JOBS[name](spark, small), table)
    assert scan.endswith(f"ReadSchema: struct<{columns}>")


def test_top_k_limits_are_applied_before_shuffle(spark, small):
    assert "TakeOrderedAndProject" in get_executed_plan(
        JOBS["top_revenue_courses"](spark, small)
    )
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(JOBS["top_courses_per_category"](spark, small)),
    )


def test_roster_runs_no_eager_scan_on_large_tables(spark, small, as_if_large):
    with records_moved(spark) as metrics:
        roster_df = JOBS["roster_by_course"](spark, small)
    assert metrics["read"] == 0 and all(
        "EqualTo(curso_id,1)" in scan
        for scan in find_table_scans(roster_df, "matriculas")
    )


def test_broadcast_join_is_not_salted(spark, exports):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_executed_plan(
            JOBS["instructor_summary"](spark, str(exports / "sf0.1"))
        )
    assert "BroadcastHashJoin" in plan and not re.search(
        "BroadcastHashJoin .*_salt", plan
    )
