SELECT titulo, instrutor, n_students AS alunos, coalesce(revenue, 0) AS faturamento, mean_rating AS media_avaliacoes
FROM ${course_figures}
WHERE id = 1 AND instrutor IS NOT NULL
