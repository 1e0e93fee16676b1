SELECT categoria, sum(n_enrollments)::BIGINT AS matriculas
FROM ${course_figures}
WHERE categoria IS NOT NULL
GROUP BY categoria
