SELECT matricula_id, arg_min(aula_id, position) AS aula_id, count(*) AS lessons_left,
       sum(duracao_minutos)::BIGINT AS minutes_left
FROM (SELECT id AS matricula_id, curso_id FROM matriculas WHERE status = 'ativa')
JOIN ${course_lessons} USING (curso_id)
ANTI JOIN (FROM progresso_aulas WHERE concluida) USING (matricula_id, aula_id)
GROUP BY matricula_id
