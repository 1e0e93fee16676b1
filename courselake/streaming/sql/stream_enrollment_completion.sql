WITH done AS (
    SELECT matricula_id, aula_id FROM progresso_aulas WHERE concluida AND data_conclusao IS NOT NULL
    UNION SELECT matricula_id, aula_id FROM progresso_envios WHERE concluida AND data_conclusao IS NOT NULL
)
SELECT matricula_id, count(*) AS n_lessons, count(done.aula_id) AS n_completed,
       (20000 * n_completed + n_lessons) // (2 * n_lessons) * 0.01 AS perc_conclusao
FROM (SELECT id AS matricula_id, curso_id FROM matriculas WHERE id IN (SELECT matricula_id FROM progresso_envios))
JOIN ${course_lessons} USING (curso_id)
LEFT JOIN done USING (matricula_id, aula_id)
GROUP BY matricula_id
