"""Registry of all jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from courselake.analytics import (
    audiences,
    people,
    progress,
    sketches,
    summaries,
    timelines,
)
from courselake.analytics import revenue as revenue_analytics
from courselake.loading import (
    accounts,
    checked_changes,
    deletes,
    deliveries,
    dumps,
    history,
    ingest,
    inserts,
    merges,
    repair,
    reset,
    roll_forward,
    sync,
    totals,
)
from courselake.models import (
    cancellation,
    comments,
    forecast,
    ratings,
    recommendations,
    segments,
    themes,
)
from courselake.quality import audits, changes, lines
from courselake.quality import deliveries as delivery_checks
from courselake.reports import (
    courses,
    documents,
    export,
    instructors,
    revenue,
    students,
)
from courselake.sources import catalog, clustered
from courselake.streaming import enrollments, player
from courselake.synthetic import dataset, seeds

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Standard reports": [
        courses.course_catalog,
        students.roster_by_course,
        students.roster_by_title,
        courses.course_syllabus,
        courses.course_ratings,
        courses.students_per_course,
        revenue.revenue_by_category,
        courses.most_active_course,
        students.enrollment_completion,
        courses.course_summary,
        instructors.instructor_summary,
        revenue.top_revenue_courses,
        students.students_without_recent_completion,
        revenue.dashboard,
        courses.low_completion_courses,
        instructors.top_rated_instructors,
        courses.popular_categories,
        students.monthly_enrollments,
        export.export_reports,
        documents.publish_api_documents,
    ],
    "Data quality": [
        lines.check_required_fields,
        lines.check_type_limits,
        lines.check_value_domains,
        lines.check_email_format,
        lines.check_completion_dates,
        delivery_checks.check_unique_keys,
        delivery_checks.validate_deliveries,
        audits.audit_foreign_keys,
        audits.audit_review_course,
        audits.audit_watch_time,
        audits.audit_stored_tables,
        changes.audit_enrollment_changes,
    ],
    "Loading and upkeep": [
        catalog.create_catalog_tables,
        ingest.ingest_csv_folder,
        ingest.ingest_csv_files,
        ingest.ingest_enrollment_csv,
        deliveries.load_deliveries_atomic,
        deliveries.load_valid_rows,
        sync.sync_with_database,
        inserts.register_students,
        inserts.insert_reviews_if_absent,
        inserts.import_course_trees,
        inserts.open_lesson_progress,
        merges.merge_enrollment_changes,
        checked_changes.apply_checked_changes,
        merges.upsert_lesson_progress,
        roll_forward.roll_forward_export,
        accounts.merge_student_accounts,
        history.enrollment_history,
        totals.refresh_course_totals,
        deletes.delete_blockers,
        deletes.delete_named_rows,
        deletes.delete_courses_cascade,
        deletes.delete_enrollments_cascade,
        repair.repair_export,
        reset.reset_and_reload,
        dumps.dump_tables,
        dumps.restore_tables,
        dumps.dump_and_restore_tables,
        clustered.write_clustered_enrollments,
    ],
    "Synthetic data": [
        dataset.populate_dataset,
        seeds.seed_instructors,
        seeds.seed_students,
        seeds.seed_courses,
        seeds.seed_curriculum,
        seeds.seed_enrollments,
        seeds.seed_progress,
        seeds.seed_reviews,
    ],
    "Analytics": [
        summaries.course_scorecard,
        summaries.student_summary,
        revenue_analytics.revenue_by_category_month,
        revenue_analytics.top_courses_per_category,
        revenue_analytics.discount_audit,
        progress.lesson_funnel,
        progress.next_lesson,
        progress.status_progress_mismatch,
        timelines.cohort_retention,
        timelines.open_enrollments_by_day,
        timelines.submissions_after_cancellation,
        people.search_names,
        people.duplicate_student_groups,
        audiences.courses_taken_together,
        audiences.similar_course_audiences,
        audiences.course_flow_rank,
        sketches.approx_instructor_reach,
        sketches.approx_active_students,
        sketches.approx_completion_days,
        sketches.approx_hot_lessons,
    ],
    "Models": [
        ratings.adjusted_course_ratings,
        cancellation.predict_cancellation,
        recommendations.recommend_courses,
        comments.predict_rating_from_comment,
        themes.review_themes,
        segments.segment_students,
        forecast.forecast_enrollments,
    ],
    "Streams": [
        enrollments.stream_dashboard,
        enrollments.stream_monthly_enrollments,
        enrollments.stream_first_day_activity,
        player.stream_progress_quarantine,
        player.stream_lesson_activity,
        player.stream_study_sessions,
        player.stream_enrollment_completion,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
