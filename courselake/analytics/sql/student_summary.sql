WITH spending AS (
    SELECT aluno_id AS id, count(*) AS n, count(*) FILTER (status = 'concluida') AS n_done,
           sum(valor_pago) FILTER (status <> 'cancelada') AS paid
    FROM matriculas GROUP BY aluno_id
), effort AS (
    SELECT aluno_id AS id, count(*) FILTER (concluida) AS lessons, sum(tempo_assistido_minutos)::BIGINT AS watched,
           max(progresso_aulas.data_conclusao) AS last_completion
    FROM progresso_aulas JOIN matriculas ON matriculas.id = matricula_id GROUP BY aluno_id
), ratings AS (
    SELECT aluno_id AS id, (200 * sum(nota)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS mean_rating
    FROM avaliacoes JOIN matriculas ON matriculas.id = matricula_id GROUP BY aluno_id
)
SELECT id, coalesce(n, 0) AS n_enrollments, coalesce(n_done, 0) AS n_completed, coalesce(paid, 0) AS total_paid,
       coalesce(lessons, 0) AS lessons_completed, coalesce(watched, 0) AS minutes_watched, last_completion, mean_rating
FROM alunos LEFT JOIN spending USING (id) LEFT JOIN effort USING (id) LEFT JOIN ratings USING (id)
