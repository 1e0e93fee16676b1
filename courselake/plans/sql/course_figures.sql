-- Every course with the counts, sums and rounded rates that reports select and rank.
SELECT *, n_lessons * greatest(n_enrollments, 1) AS n_possible,
       (200 * stars + n_reviews) // nullif(2 * n_reviews, 0) * 0.01 AS mean_rating,
       (20000 * n_completions + n_possible) // nullif(2 * n_possible, 0) * 0.01 AS completion_perc
FROM (
    SELECT cursos.*,
           (SELECT count(*) FROM matriculas WHERE curso_id = cursos.id) AS n_enrollments,
           (SELECT count(*) FROM matriculas WHERE curso_id = cursos.id AND status = 'ativa') AS n_active,
           (SELECT count(DISTINCT aluno_id) FROM matriculas WHERE curso_id = cursos.id) AS n_students,
           (SELECT sum(valor_pago) FROM matriculas WHERE curso_id = cursos.id AND status <> 'cancelada') AS revenue,
           (SELECT count(*) FROM avaliacoes WHERE curso_id = cursos.id) AS n_reviews,
           (SELECT sum(nota)::BIGINT FROM avaliacoes WHERE curso_id = cursos.id) AS stars,
           (SELECT count(*) FROM ${course_lessons} WHERE curso_id = cursos.id) AS n_lessons,
           (SELECT count(*) FROM progresso_aulas JOIN matriculas ON matriculas.id = matricula_id
            WHERE curso_id = cursos.id AND concluida) AS n_completions,
           (SELECT nome FROM categorias WHERE categorias.id = categoria_id) AS categoria,
           (SELECT nome FROM instrutores WHERE instrutores.id = instrutor_id) AS instrutor
    FROM cursos
)
