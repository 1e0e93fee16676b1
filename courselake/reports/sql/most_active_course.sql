SELECT id, titulo, n_active AS matriculas_ativas
FROM ${course_figures}
WHERE n_active > 0
ORDER BY n_active DESC, id LIMIT 1
