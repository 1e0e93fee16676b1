SELECT id, titulo, categoria, instrutor, n_enrollments, n_active AS matriculas_ativas,
       coalesce(revenue, 0) AS faturamento, n_reviews AS qtd_avaliacoes, mean_rating AS media_avaliacoes, n_lessons,
       completion_perc AS taxa_perc
FROM ${course_figures}
