WITH cohorts AS (
    SELECT aluno_id, date_trunc('month', min(data_matricula)) AS began,
           count(*) OVER (PARTITION BY began) AS cohort_size
    FROM matriculas GROUP BY aluno_id
)
SELECT strftime(began, '%Y-%m') AS cohort,
       date_diff('month', began, timezone('UTC', progresso_aulas.data_conclusao))::INT AS months_since,
       cohort_size, count(DISTINCT aluno_id) AS n_active,
       (20000 * n_active + cohort_size) // (2 * cohort_size) * 0.01 AS retention_perc
FROM progresso_aulas JOIN matriculas ON matriculas.id = matricula_id JOIN cohorts USING (aluno_id)
WHERE concluida AND months_since >= 0
GROUP BY cohort, months_since, cohort_size
