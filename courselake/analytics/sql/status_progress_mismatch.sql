WITH taught AS ${course_lessons}, states AS (
    SELECT e.*,
           (SELECT count(*) FROM taught WHERE curso_id = e.curso_id) AS n_lessons,
           (SELECT count(*) FROM progresso_aulas JOIN taught USING (aula_id)
            WHERE matricula_id = e.id AND curso_id = e.curso_id AND concluida) AS n_completed,
           EXISTS (FROM progresso_aulas LEFT JOIN taught USING (aula_id)
                   WHERE matricula_id = e.id AND taught.curso_id IS DISTINCT FROM e.curso_id) AS has_strayed
    FROM matriculas e
)
SELECT * FROM (
    SELECT id AS matricula_id,
           unnest([
               if(status = 'concluida' AND n_completed < n_lessons, 'completed_with_lessons_left', NULL),
               if(status = 'ativa' AND n_completed = n_lessons AND n_lessons > 0, 'active_with_all_done', NULL),
               if(status = 'concluida' AND data_conclusao IS NULL, 'completed_without_date', NULL),
               if(status <> 'concluida' AND data_conclusao IS NOT NULL, 'date_without_completion', NULL),
               if(has_strayed, 'foreign_progress', NULL)
           ]) AS issue,
           n_lessons, n_completed
    FROM states
) WHERE issue IS NOT NULL
