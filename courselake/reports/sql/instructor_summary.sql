SELECT nome AS instrutor, count(course.id) AS cursos,
       (SELECT count(DISTINCT aluno_id) FROM matriculas
        WHERE curso_id IN (SELECT id FROM cursos WHERE instrutor_id = instrutores.id)) AS alunos_total,
       ((200 * sum(stars) + sum(n_reviews)) // nullif(2 * sum(n_reviews), 0))::BIGINT * 0.01 AS media_avaliacoes
FROM instrutores LEFT JOIN ${course_figures} course ON instrutor_id = instrutores.id
GROUP BY instrutores.id, nome
