"""Tests for the loading jobs: target table contents, atomicity and idempotency."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import explode

from courselake.crosscheck import get_duckdb_query
from courselake.defaults import LOAD_TIME
from courselake.jobs import JOBS
from courselake.loading import deletes, ingest, inserts, merges, repair, reset, totals
from courselake.quality.audits import audit_foreign_keys, audit_stored_tables
from courselake.schema import ALUNOS, PROGRESSO_AULAS, STORED_TABLES, TABLES
from courselake.sources.files import HadoopPath
from courselake.sources.tables import open_tables, create_working_copy
from courselake.sources.warehouse import Warehouse
from tests import awkward, school
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_checks_concurrently,
    make_delivery_rows,
    query_duckdb_rows,
    collect_rows,
    parse_utc,
    write_tables,
)


def contents(spark, target):
    warehouse = Warehouse(spark, target)
    return {
        name: sorted(collect_rows(warehouse.read(name)), key=repr)
        for name in warehouse.tables
    }


@pytest.fixture(scope="module")
def reruns(request, spark, small, tmp_path_factory):
    target_root = tmp_path_factory.mktemp("reruns")

    def check_idempotent(name):
        target = str(target_root / name)
        JOBS[name](spark, small, target=target)
        after_first_run = contents(spark, target)
        JOBS[name](spark, small, target=target)
        assert contents(spark, target) == after_first_run

    return run_checks_concurrently(request, check_idempotent)


@pytest.mark.parametrize(
    "name",
    [
        "register_students",
        "insert_reviews_if_absent",
        "open_lesson_progress",
        "import_course_trees",
        "merge_enrollment_changes",
        "upsert_lesson_progress",
        "refresh_course_totals",
        "delete_enrollments_cascade",
        "reset_and_reload",
        "apply_checked_changes",
        "merge_student_accounts",
    ],
)
def test_job_is_idempotent(reruns, name):
    reruns[name].result()


@pytest.mark.parametrize("name", ["merge_enrollment_changes", "upsert_lesson_progress"])
def test_failure_before_commit_leaves_target_unchanged(
    spark, small, target, monkeypatch, name
):
    create_working_copy(open_tables(spark, small), STORED_TABLES, target, "test")
    before = contents(spark, target)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "create_text", raise_interrupted)
        JOBS[name](spark, small, target=target)
    assert contents(spark, target) == before
    assert_matches_sql(JOBS[name](spark, small, target=target), small, name)


def test_csv_quarantine_preserves_invalid_lines_verbatim(spark, awkward_folder, target):
    ingest.ingest_csv_files(spark, awkward_folder, target=target)
    quarantine_df = (
        Warehouse(spark, target)
        .read(ingest.QUARANTINE)
        .select("tabela", "texto", explode("rules"))
    )
    sql = f"SELECT tabela, nullif(texto, ''), rule FROM linhas_csv NATURAL JOIN ({get_duckdb_query('row_violations')})"
    assert_same_rows(quarantine_df, query_duckdb_rows(awkward_folder, sql))


def test_ingest_csv_folder_parses_each_line_independently(spark, tmp_path, target):
    folder = tmp_path / "in" / "tabela=categorias"
    folder.mkdir(parents=True)
    # Synthetic input with a header, an unclosed quote and CRLF line endings.
    (folder / "a.csv").write_bytes(
        'id,nome,descricao\r\n1,"Aberta,\r\n2,"Música, ""ao vivo""",\r\n'.encode()
    )
    assert collect_rows(
        ingest.ingest_csv_folder(spark, str(folder.parent), target=target)
    ) == [("categorias", 3, 1, 1, 1)]
    assert collect_rows(open_tables(spark, target).categorias) == [
        (2, 'Música, "ao vivo"', None)
    ]
    with pytest.raises(FileNotFoundError, match="tabela="):
        ingest.ingest_csv_folder(spark, str(folder))


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    progress_df = spark.sql(
        "SELECT 1L AS id, 2L AS matricula_id, 3L AS aula_id, boolean(NULL) AS concluida"
    )
    assert collect_rows(
        inserts.with_defaults(progress_df, PROGRESSO_AULAS, LOAD_TIME)
    ) == [(1, 2, 3, None, None, 0)]
    with pytest.raises(ValueError, match="nome, email, data_nascimento"):
        inserts.with_defaults(spark.range(1), ALUNOS, LOAD_TIME)


@pytest.mark.parametrize("folder", ["medium", "awkward_folder", "empty_folder"])
def test_open_lesson_progress_inserts_missing_rows_with_sequential_ids(
    spark, request, target, folder
):
    folder = request.getfixturevalue(folder)
    inserted_df = inserts.open_lesson_progress(spark, folder, target=target)
    assert_matches_sql(inserted_df.drop("id"), folder, "unopened_lessons")
    ((max_id,),) = query_duckdb_rows(
        folder, "SELECT coalesce(max(id), 0) FROM progresso_aulas"
    )
    assert_same_rows(
        inserted_df.select("id"),
        spark.range(max_id + 1, max_id + 1 + inserted_df.count()),
    )
    before_df = open_tables(spark, folder).progresso_aulas
    after_df = open_tables(spark, target).progresso_aulas
    assert_same_rows(after_df, before_df.unionByName(inserted_df))


def test_imported_course_trees_are_complete_with_valid_foreign_keys(
    spark, medium, target
):
    id_mapping_df = inserts.import_course_trees(spark, medium, target=target)
    tables = open_tables(spark, target)
    assert (
        tables.cursos.count() + tables.modulos.count() + tables.aulas.count()
        == id_mapping_df.count()
    )
    for child_df, parent_df, foreign_key in (
        (tables.modulos, tables.cursos, "curso_id"),
        (tables.aulas, tables.modulos, "modulo_id"),
    ):
        assert child_df.select(foreign_key).subtract(parent_df.select("id")).isEmpty()
        assert child_df.where("titulo IS NULL OR ordem IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("merge_enrollment_changes", "matriculas_mudancas"),
        ("refresh_course_totals", "matriculas_mudancas"),
        ("upsert_lesson_progress", "progresso_envios"),
    ],
)
def test_out_of_order_batches_match_single_batch_result(
    spark, awkward_folder, tmp_path, target, name, feed
):
    table_rows = awkward.build_edge_case_tables(seed=1)
    random.Random(2).shuffle(table_rows[feed])
    for i in range(3):
        result_df = JOBS[name](
            spark,
            write_tables(
                tmp_path / str(i), **table_rows | {feed: table_rows[feed][i::3]}
            ),
            target=target,
        )
    assert_matches_sql(result_df, awkward_folder, name)


def test_upsert_preserves_ids_and_quarantines_invalid_submissions(
    spark, awkward_folder, target
):
    merges.upsert_lesson_progress(spark, awkward_folder, target=target)
    ids_before = {
        row[1:3]: row[0]
        for row in collect_rows(open_tables(spark, awkward_folder).progresso_aulas)
    }
    ids_after = {
        row[1:3]: row[0]
        for row in collect_rows(open_tables(spark, target).progresso_aulas)
    }
    new_ids = [row_id for key, row_id in ids_after.items() if key not in ids_before]
    assert ids_before.items() <= ids_after.items()
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(ids_before.values())

    sql = f"""SELECT envio_id, rule FROM ({get_duckdb_query("stream_progress_quarantine")})
              UNION SELECT envio_id, 'required' FROM progresso_envios WHERE ocorrido_em IS NULL
              UNION SELECT envio_id, 'enrollment_missing' FROM progresso_envios WHERE matricula_id NOT IN
                    (SELECT id FROM matriculas UNION SELECT matricula_id FROM matriculas_mudancas)"""
    rejected_df = Warehouse(spark, target).read(merges.REJECTED_SUBMISSIONS)
    assert_same_rows(
        rejected_df.select("envio_id", explode("rules")),
        query_duckdb_rows(awkward_folder, sql),
    )


def test_incremental_totals_match_full_recompute_regardless_of_cutoffs(
    spark, awkward_folder
):
    start = parse_utc("2024-08-31 23:30:00")
    cutoffs = [
        start,
        start + timedelta(seconds=1),
        start + timedelta(days=2),
        start + timedelta(days=16),
    ]
    totals_df = totals.refresh_course_totals(spark, awkward_folder, cutoffs=cutoffs)
    assert_matches_sql(totals_df, awkward_folder, "refresh_course_totals")


def test_totals_include_new_change_with_same_timestamp_as_last_processed(
    spark, tmp_path, target
):
    changes = [
        (
            i,
            "delete",
            i,
            *[None] * 6,
            school.DEFAULT_TIMESTAMP,
            school.DEFAULT_TIMESTAMP,
        )
        for i in (1, 2)
    ]
    for n in (1, 2):
        folder = write_tables(
            tmp_path / str(n), **school.TABLE_ROWS, matriculas_mudancas=changes[:n]
        )
        assert_matches_sql(
            totals.refresh_course_totals(spark, folder, target=target),
            folder,
            "refresh_course_totals",
        )


def test_blocked_delete_writes_nothing_and_allowed_delete_cascades(
    spark, school_folder, tmp_path
):
    effects_df = deletes.delete_courses_cascade(
        spark, school_folder, target=str(tmp_path)
    )
    assert_same_rows(
        effects_df,
        [
            ("advanced", "matriculas", 4, "blocks"),
            ("advanced", "avaliacoes", 2, "blocks"),
            ("unused", "cursos", 3, "deleted"),
            ("unused", "modulos", 4, "deleted"),
            ("unused", "aulas", 5, "deleted"),
        ],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["unused"]
    remaining_ids = {
        name: [row[0] for row in rows]
        for name, rows in contents(spark, tmp_path / "unused").items()
    }
    assert remaining_ids == {
        "cursos": [1, 2, 4],
        "modulos": [1, 2, 3],
        "aulas": [1, 2, 3, 4],
        "progresso_aulas": [*range(1, 7)],
    }


def test_deleted_and_remaining_rows_reconcile_with_source(
    spark, awkward_folder, target
):
    deleted_keys = {
        row[:2]
        for row in collect_rows(
            deletes.delete_enrollments_cascade(spark, awkward_folder, target=target)
        )
    }
    for name, remaining_rows in contents(spark, target).items():
        source_rows = query_duckdb_rows(awkward_folder, f"FROM {name}")
        assert_same_rows(
            remaining_rows,
            [row for row in source_rows if (name, row[0]) not in deleted_keys],
        )
    assert deletes.delete_enrollments_cascade(
        spark, awkward_folder, target=target
    ).isEmpty()


def test_reset_preserves_schemas_and_reloaded_values(spark, small, target):
    reset.reset_and_reload(spark, small, target=target)
    source = open_tables(spark, small)
    warehouse = Warehouse(spark, target)
    for name in STORED_TABLES:
        assert warehouse.read(name).dtypes == source[name].dtypes
        assert_same_rows(
            warehouse.read(name).drop("id"),
            [] if TABLES[name].foreign_keys else source[name].drop("id"),
        )


def test_repair_export_passes_audit_and_removes_only_reported_rows(
    spark, awkward_folder, target
):
    removed_keys = {
        row[:2]
        for row in collect_rows(
            repair.repair_export(spark, awkward_folder, target=target)
        )
    }
    assert removed_keys and audit_stored_tables(spark, target).isEmpty()
    for name in STORED_TABLES:
        source_rows = query_duckdb_rows(awkward_folder, f"FROM {name}")
        assert_same_rows(
            open_tables(spark, target)[name],
            [row for row in source_rows if (name, row[0]) not in removed_keys],
        )


@pytest.mark.parametrize(
    "name",
    ["insert_reviews_if_absent", "open_lesson_progress", "upsert_lesson_progress"],
)
def test_foreign_key_lookup_uses_target_parent_tables_when_present(
    spark, tmp_path, target, name
):
    reviews = make_delivery_rows(("avaliacoes", "9,4,2,5,,2024-09-01 10:00:00"))
    submissions = [
        (1, 4, 4, False, None, 3, school.DEFAULT_TIMESTAMP, school.DEFAULT_TIMESTAMP)
    ]
    folder = write_tables(
        tmp_path / "source",
        **school.TABLE_ROWS,
        linhas_csv=reviews,
        progresso_envios=submissions,
    )
    tables = open_tables(spark, folder)
    deletes.delete_rows(
        tables,
        "matriculas",
        tables.matriculas.where("id = 4"),
        create_working_copy(tables, STORED_TABLES, target, "test"),
    )
    JOBS[name](spark, folder, target=target)
    assert collect_rows(audit_foreign_keys(spark, target)) == []


@pytest.mark.parametrize(
    "name",
    [
        "ingest_enrollment_csv",
        "import_course_trees",
        "refresh_course_totals",
        "stream_dashboard",
    ],
)
def test_job_requiring_dedicated_target_rejects_shared_target(
    spark, school_folder, target, name
):
    warehouse = create_working_copy(
        open_tables(spark, school_folder), STORED_TABLES, target, "test"
    )
    with pytest.raises(ValueError, match="target of its own"):
        JOBS[name](spark, school_folder, target=target)
    assert Warehouse(spark, target).version == warehouse.version


def test_upsert_ignores_stale_submission_after_purge_rewrites_table(
    spark, tmp_path, target
):
    def upsert_and_purge(submission_id, minutes, event_date):
        submissions = [
            (
                submission_id,
                4,
                4,
                False,
                None,
                minutes,
                parse_utc(event_date),
                school.DEFAULT_TIMESTAMP,
            )
        ]
        folder = write_tables(
            tmp_path / event_date, **school.TABLE_ROWS, progresso_envios=submissions
        )
        progress_df = merges.upsert_lesson_progress(spark, folder, target=target)
        deletes.delete_enrollments_cascade(
            spark, folder, target=target, before=date(2025, 1, 1)
        )
        return (
            progress_df.where("matricula_id = 4 AND aula_id = 4")
            .first()
            .tempo_assistido_minutos
        )

    assert upsert_and_purge(2, 7, "2024-09-02") == 7
    assert upsert_and_purge(1, 3, "2024-09-01") == 7
