SELECT report, unnest(['csv', 'parquet']) AS format, n_rows
FROM (VALUES
    ('course_catalog', (SELECT count(*) FROM ${course_catalog})),
    ('roster_by_course', (SELECT count(*) FROM ${roster_by_course})),
    ('roster_by_title', (SELECT count(*) FROM ${roster_by_title})),
    ('course_syllabus', (SELECT count(*) FROM ${course_syllabus})),
    ('course_ratings', (SELECT count(*) FROM ${course_ratings})),
    ('students_per_course', (SELECT count(*) FROM ${students_per_course})),
    ('revenue_by_category', (SELECT count(*) FROM ${revenue_by_category})),
    ('most_active_course', (SELECT count(*) FROM ${most_active_course})),
    ('enrollment_completion', (SELECT count(*) FROM ${enrollment_completion})),
    ('course_summary', (SELECT count(*) FROM ${course_summary})),
    ('instructor_summary', (SELECT count(*) FROM ${instructor_summary})),
    ('top_revenue_courses', (SELECT count(*) FROM ${top_revenue_courses})),
    ('students_without_recent_completion', (SELECT count(*) FROM ${students_without_recent_completion})),
    ('dashboard', (SELECT count(*) FROM ${dashboard})),
    ('low_completion_courses', (SELECT count(*) FROM ${low_completion_courses})),
    ('top_rated_instructors', (SELECT count(*) FROM ${top_rated_instructors})),
    ('popular_categories', (SELECT count(*) FROM ${popular_categories})),
    ('monthly_enrollments', (SELECT count(*) FROM ${monthly_enrollments}))
) sizes(report, n_rows)
