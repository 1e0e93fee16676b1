-- The rows that open_lesson_progress adds, without their ids.
SELECT *, false AS concluida, NULL::TIMESTAMPTZ AS data_conclusao, 0 AS tempo_assistido_minutos
FROM (
    SELECT id AS matricula_id, aula_id FROM matriculas JOIN ${course_lessons} USING (curso_id) WHERE status = 'ativa'
    EXCEPT SELECT matricula_id, aula_id FROM progresso_aulas
)
