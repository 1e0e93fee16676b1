"""Validate the models against brute-force reference implementations and holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from courselake.models.cancellation import predict_cancellation
from courselake.models.comments import predict_rating_from_comment
from courselake.models.forecast import forecast_enrollments
from courselake.models.ratings import adjusted_course_ratings
from courselake.models.recommendations import recommend_courses
from courselake.models.segments import segment_students
from courselake.models.themes import review_themes
from courselake.schema import TABLES
from courselake.sources.tables import open_tables
from tests import school
from tests.support import (
    assert_same_rows,
    query_duckdb,
    query_duckdb_rows,
    collect_rows,
    parse_utc,
    write_tables,
)

MODELS = [
    adjusted_course_ratings,
    predict_cancellation,
    recommend_courses,
    predict_rating_from_comment,
    review_themes,
    segment_students,
    forecast_enrollments,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, exports):
    return str(exports / request.param)


def load_with_modified_table(spark, folder, table_name, transform):
    tables = open_tables(spark, folder)
    return {
        name: transform(tables[name]) if name == table_name else tables[name]
        for name in TABLES
    }


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_folder, model):
    assert collect_rows(model(spark, empty_folder)) == []


@pytest.mark.parametrize("folder", ["medium", "awkward_folder"])
def test_adjusted_ratings_match_pandas_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = "SELECT a.curso_id, aluno_id, nota FROM avaliacoes a JOIN matriculas m ON m.id = matricula_id"
    reviews_pdf = query_duckdb(folder, sql).to_pandas()
    centered = reviews_pdf.nota - reviews_pdf.nota.mean()
    student_bias = 0
    for _ in range(10):
        course_effect = (
            (centered - student_bias)
            .groupby(reviews_pdf.curso_id)
            .transform(lambda x: x.sum() / (len(x) + 5))
        )
        student_bias = (
            (centered - course_effect)
            .groupby(reviews_pdf.aluno_id)
            .transform(lambda x: x.sum() / (len(x) + 2))
        )
    by_course = reviews_pdf.assign(
        adjusted=course_effect + reviews_pdf.nota.mean()
    ).groupby("curso_id")
    expected = by_course.agg(
        n=("nota", "size"), mean=("nota", "mean"), adjusted=("adjusted", "first")
    )
    assert_same_rows(adjusted_course_ratings(spark, folder), expected.itertuples())


def test_cancellation_scoring_works_in_session_with_observed_metrics(
    spark, school_folder
):
    spark.range(1).observe(Observation(), count("*")).collect()
    predictions = sorted(
        collect_rows(predict_cancellation(spark, school_folder, split=date(2024, 3, 1)))
    )
    assert [(enrollment, cancelled) for enrollment, cancelled, _ in predictions] == [
        (4, False),
        (5, False),
        (6, False),
    ]
    assert all(0 < probability < 1 for _, _, probability in predictions)


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, sample):
    predictions_pdf = predict_cancellation(spark, sample).toPandas()
    n_cancelled = predictions_pdf.cancelled.sum()
    n_retained = (~predictions_pdf.cancelled).sum()
    rank_sum = predictions_pdf.probability.rank()[predictions_pdf.cancelled].sum()
    assert (rank_sum - n_cancelled * (n_cancelled + 1) / 2) / (
        n_cancelled * n_retained
    ) >= 0.65
    assert (
        abs(predictions_pdf.probability.mean() - predictions_pdf.cancelled.mean())
        <= 0.03
    )


def test_cancellation_scores_include_orphans_and_have_no_label_leakage(
    spark, awkward_folder
):
    predictions_df = predict_cancellation(spark, awkward_folder)
    sql = "SELECT id, status = 'cancelada' FROM matriculas WHERE data_matricula >= '2024-01-01'"
    assert_same_rows(
        predictions_df.drop("probability"), query_duckdb_rows(awkward_folder, sql)
    )
    assert all(
        0 <= probability <= 1 for _, _, probability in collect_rows(predictions_df)
    )

    masked_status = expr("IF(data_matricula >= '2024-01-01', 'ativa', status)")
    masked_tables = load_with_modified_table(
        spark,
        awkward_folder,
        "matriculas",
        lambda df: df.withColumn("status", masked_status),
    )
    assert_same_rows(
        predict_cancellation(spark, masked_tables).drop("cancelled"),
        predictions_df.drop("cancelled"),
    )


@pytest.mark.parametrize(
    ("split", "probability"), [(date(2024, 1, 1), 0.0), (date(2000, 1, 1), 0.5)]
)
def test_cancellation_handles_single_class_or_empty_training_set(
    spark, school_folder, split, probability
):
    assert {
        p
        for _, _, p in collect_rows(
            predict_cancellation(spark, school_folder, split=split)
        )
    } == {probability}


def get_courses_by_student(folder, comparison_op):
    sql = f"""SELECT aluno_id, list(curso_id) FROM matriculas
              WHERE data_matricula {comparison_op} '2024-05-01' AND curso_id IN (SELECT id FROM cursos) GROUP BY ALL"""
    return {
        student: set(courses) for student, courses in query_duckdb_rows(folder, sql)
    }


def get_validated_recommendations(spark, folder):
    history = get_courses_by_student(folder, "<")
    recommendations = defaultdict(list)
    for student, *recommendation in sorted(
        collect_rows(recommend_courses(spark, folder))
    ):
        recommendations[student].append(recommendation)
    known_courses = set().union(*history.values())
    assert recommendations.keys() <= history.keys()
    for student, enrolled in history.items():
        positions, courses, scores = (
            [recommendation[i] for recommendation in recommendations[student]]
            for i in range(3)
        )
        assert positions == list(
            range(1, min(5, len(known_courses) - len(enrolled)) + 1)
        )
        assert (
            len(set(courses)) == len(courses)
            and known_courses.issuperset(courses)
            and enrolled.isdisjoint(courses)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return history, {
        student: {course for _, course, _ in rows}
        for student, rows in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, sample):
    history, recommendations = get_validated_recommendations(spark, sample)
    student_counts = Counter(
        course for enrolled in history.values() for course in enrolled
    )
    popular_courses = sorted(
        student_counts, key=lambda course: (-student_counts[course], course)
    )[:100]
    holdout = {
        student: courses
        for student, courses in get_courses_by_student(sample, ">=").items()
        if student in history
    }
    hits = sum(
        bool(courses & recommendations[student]) for student, courses in holdout.items()
    )
    candidates = {
        student: [
            course for course in popular_courses if course not in history[student]
        ]
        for student in holdout
    }
    baseline_hits = sum(
        not courses.isdisjoint(candidates[student][:5])
        for student, courses in holdout.items()
    )
    assert hits > baseline_hits


@pytest.mark.parametrize("folder", ["school_folder", "awkward_folder"])
def test_recommendations_return_k_courses_when_available(
    spark, request, as_if_large, folder
):
    get_validated_recommendations(spark, request.getfixturevalue(folder))


def test_recommendations_match_brute_force_top_k(spark, awkward_folder, as_if_large):
    sql = """SELECT aluno_id, list(curso_id ORDER BY data_matricula, id) FROM matriculas
             WHERE data_matricula < '2024-05-01' AND curso_id IN (SELECT id FROM cursos) GROUP BY ALL"""
    sequences = dict(query_duckdb_rows(awkward_folder, sql))
    category_by_course = dict(
        query_duckdb_rows(awkward_folder, "SELECT id, categoria_id FROM cursos")
    )
    popularity = Counter(
        course for sequence in sequences.values() for course in sequence
    )
    transitions = [
        transition
        for sequence in sequences.values()
        for transition in zip(sequence, sequence[1:])
    ]
    expected = []
    for student, sequence in sequences.items():
        course_transitions = Counter(b for a, b in transitions if a == sequence[-1])
        category_transitions = Counter(
            b
            for a, b in transitions
            if category_by_course[a] == category_by_course[sequence[-1]]
        )
        signals = [
            (1, course_transitions),
            (1, category_transitions),
            (0.001, popularity),
        ]
        scores = {
            c: max(w * n[c] / (n.total() + 5) for w, n in signals)
            for c in popularity
            if c not in sequence
        }
        top_courses = sorted(scores, key=lambda course: (-scores[course], course))[:3]
        expected += [
            (student, position, course, scores[course])
            for position, course in enumerate(top_courses, 1)
        ]
    assert_same_rows(recommend_courses(spark, awkward_folder, k=3), expected)


def test_recommendations_ignore_enrollments_after_split(spark, small):
    training_tables = load_with_modified_table(
        spark, small, "matriculas", lambda df: df.where("data_matricula < '2024-05-01'")
    )
    assert_same_rows(
        recommend_courses(spark, training_tables), recommend_courses(spark, small)
    )


def test_rating_prediction_outperforms_mean_baseline(spark, sample):
    sql = "SELECT avg(nota) FROM avaliacoes WHERE trim(comentario) <> '' AND data_avaliacao < '2024-01-01'"
    ((mean_rating,),) = query_duckdb_rows(sample, sql)
    predictions_pdf = predict_rating_from_comment(spark, sample).toPandas()
    assert (predictions_pdf.nota - predictions_pdf.predicted).abs().mean() <= 0.7 * (
        predictions_pdf.nota - mean_rating
    ).abs().mean()


def test_rating_prediction_covers_all_comments_and_depends_only_on_text(
    spark, awkward_folder
):
    sql = "SELECT id, comentario FROM avaliacoes WHERE trim(comentario, ' ') <> '' AND data_avaliacao >= '2024-01-01'"
    comments = dict(query_duckdb_rows(awkward_folder, sql))
    predictions = {
        review_id: rating
        for review_id, _, rating in collect_rows(
            predict_rating_from_comment(spark, awkward_folder)
        )
    }
    assert predictions.keys() == comments.keys()
    assert all(1 <= rating <= 5 for rating in predictions.values())
    assert len(
        {(comments[review_id], rating) for review_id, rating in predictions.items()}
    ) == len(set(comments.values()))


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [([], 3.0), ([("bom", 5)], 5.0), ([("👍", 5), ("👎", 2)], 3.5)],
)
def test_rating_prediction_handles_minimal_training_data(
    spark, tmp_path, earlier, expected
):
    reviews = [
        (i, i, 1, rating, comment, parse_utc("2023-01-01"))
        for i, (comment, rating) in enumerate(earlier)
    ]
    folder = write_tables(
        tmp_path, avaliacoes=[*reviews, (9, 9, 1, 1, "novo", parse_utc("2024-01-01"))]
    )
    assert collect_rows(predict_rating_from_comment(spark, folder)) == [
        (9, 1, pytest.approx(expected))
    ]


def test_review_themes_rank_low_rating_theme_first(spark, tmp_path):
    # All comments, including the spam, are synthetic.
    comments = [
        (1, 1, "O áudio chia! O ÁUDIO some."),
        (1, 2, "Gostei, mas o áudio falha e o projeto final ajuda"),
        (1, 5, "O projeto final encanta."),
        (1, 5, "Compre em http://spam.example"),
        (2, 1, "Enfim.\nO projeto final confunde"),
        (2, 5, "O áudio é limpo. A caneca chegou."),
        (2, 3, None),
        (99, 1, "O áudio chia"),
    ]
    reviews = [
        (i, i, course, rating, comment, school.DEFAULT_TIMESTAMP)
        for i, (course, rating, comment) in enumerate(comments)
    ]
    themes_df = review_themes(
        spark,
        write_tables(tmp_path, cursos=school.TABLE_ROWS["cursos"], avaliacoes=reviews),
    )
    assert_same_rows(
        themes_df.drop("titulo"),
        [
            (1, 1, "áudio", 2, 2, Decimal("1.50"), 1.0, "o áudio chia"),
            (
                1,
                2,
                "projeto final",
                2,
                1,
                Decimal("3.50"),
                0.0,
                "o projeto final ajuda",
            ),
            (
                2,
                1,
                "projeto final",
                1,
                1,
                Decimal("1.00"),
                0.5,
                "o projeto final confunde",
            ),
            (2, 2, "áudio", 1, 0, Decimal("5.00"), -0.5, "o áudio é limpo"),
        ],
    )


def test_top_themes_in_sample_data_are_complete_phrases(spark, medium):
    review_counts = Counter(
        dict(
            collect_rows(review_themes(spark, medium).groupBy("theme").sum("n_reviews"))
        )
    )
    unigrams = (
        "apostila áudio didática edição explicação fórum material ritmo suporte".split()
    )
    assert dict(review_counts.most_common(12)).keys() == {
        *unigrams,
        "parte prática",
        "projeto final",
        "sequência das aulas",
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_course_specific_complaints_rank_first_regardless_of_wording_and_scale(
    spark, exports, scale
):
    # The complaints are synthetic.
    paraphrases = ["Áudio péssimo", "Não gostei do áudio", "Achei o áudio muito baixo"]
    complaints = [(2, "O certificado nunca chegou.")] * 150 + [
        (3, text) for text in paraphrases
    ] * 20
    tables = open_tables(spark, exports / scale)
    course_ids = [
        course for (course,) in collect_rows(tables.cursos.select("id").orderBy("id"))
    ]
    injected_rows = [
        (-i, -i, course_ids[idx], 1, text, school.DEFAULT_TIMESTAMP)
        for i, (idx, text) in enumerate(complaints, start=1)
    ]
    reviews_df = tables.avaliacoes.union(
        spark.createDataFrame(injected_rows, tables.avaliacoes.schema)
    )
    top_themes_df = review_themes(
        spark, {"avaliacoes": reviews_df, "cursos": tables.cursos}
    ).where("position = 1")
    top_theme_by_course = {
        course: rest
        for course, *rest in collect_rows(
            top_themes_df.select("curso_id", "theme", "n_low")
        )
    }
    assert top_theme_by_course[course_ids[2]] == ["certificado", 150]
    assert (
        top_theme_by_course[course_ids[3]][0] == "áudio"
        and top_theme_by_course[course_ids[3]][1] >= 60
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, exports, scale):
    students_pdf = segment_students(spark, str(exports / scale)).toPandas()
    features = np.log1p(
        students_pdf[
            ["n_enrollments", "n_completed", "n_cancelled", "total_paid"]
        ].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(students_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[students_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), students_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.4 * (features**2).sum()


def test_segments_include_per_student_metrics(spark, awkward_folder):
    sql = """SELECT aluno_id, count(*), count(*) FILTER (status = 'concluida'), count(*) FILTER (status = 'cancelada'),
                    coalesce(sum(valor_pago) FILTER (status <> 'cancelada'), 0) FROM matriculas GROUP BY ALL"""
    students = collect_rows(segment_students(spark, awkward_folder))
    assert_same_rows(
        (row[:-1] for row in students), query_duckdb_rows(awkward_folder, sql)
    )
    assert len({row[1:] for row in students}) == len({row[1:-1] for row in students})


@pytest.mark.parametrize("n_kinds", [1, 2])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, n_kinds
):
    rows = [
        (i, i, 1, date(2024, 1, 1), None, "ativa", Decimal(7 + i % n_kinds))
        for i in range(12)
    ]
    students_df = segment_students(spark, write_tables(tmp_path, matriculas=rows))
    assert students_df.select("segment").distinct().count() == n_kinds


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    sql = "SELECT categoria_id, data_matricula FROM matriculas JOIN cursos ON cursos.id = curso_id"
    counts = Counter(query_duckdb_rows(sample, sql))
    rows = collect_rows(forecast_enrollments(spark, sample))
    assert len(rows) == 28 * len(query_duckdb_rows(sample, "FROM categorias"))
    assert all(
        actual == counts[category, day] and 0 <= forecast < math.inf
        for category, day, actual, forecast in rows
    )
    last_week = {
        day.weekday(): day
        for day in (date(2024, 7, 28) + timedelta(days=i) for i in range(7))
    }
    baseline_sse = sum(
        (actual - counts[category, last_week[day.weekday()]]) ** 2
        for category, day, actual, _ in rows
    )
    assert sum((actual - forecast) ** 2 for *_, actual, forecast in rows) < baseline_sse


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(
    spark, tmp_path
):
    mondays = [
        date(2024, 7, 29) - timedelta(weeks=weeks_ago)
        for weeks_ago in range(100)
        for _ in range(100 - weeks_ago)
    ]
    course_dates = [(1, day) for day in mondays] + [(3, date(2024, 8, 5))] * 50
    enrollments = [
        (i, i, course, day, None, "ativa", Decimal(0))
        for i, (course, day) in enumerate(course_dates)
    ]
    folder = write_tables(tmp_path, **school.TABLE_ROWS | {"matriculas": enrollments})
    forecasts = {
        row[:2]: row[-1]
        for row in collect_rows(
            forecast_enrollments(spark, folder).where("forecast > 0")
        )
    }
    assert forecasts == pytest.approx(
        {(1, date(2024, 8, 5 + 7 * week)): 101 + week for week in range(4)}, abs=0.5
    )
