SELECT *, lag(n_started) OVER (PARTITION BY curso_id ORDER BY position) - n_started AS drop_off
FROM (
    SELECT aula_id, curso_id, position, count(concluida) AS n_started, count(*) FILTER (concluida) AS n_completed,
           coalesce(sum(tempo_assistido_minutos), 0)::BIGINT AS minutes_watched
    FROM ${course_lessons}
    LEFT JOIN (progresso_aulas JOIN matriculas ON matriculas.id = matricula_id) USING (aula_id, curso_id)
    GROUP BY ALL
)
