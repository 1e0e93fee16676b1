WITH named AS (
    SELECT 'advanced' AS request, id AS curso_id FROM cursos WHERE nivel = 'avancado'
    UNION ALL
    SELECT 'unused', id FROM cursos
    WHERE id NOT IN (SELECT curso_id FROM matriculas UNION SELECT curso_id FROM avaliacoes)
), blocking AS (
    SELECT request, 'matriculas' AS table_name, id AS row_id FROM named JOIN matriculas USING (curso_id)
    UNION ALL SELECT request, 'avaliacoes', id FROM named JOIN avaliacoes USING (curso_id)
), doomed AS (
    SELECT request, 'cursos' AS table_name, curso_id AS row_id FROM named
    UNION ALL SELECT request, 'modulos', id FROM named JOIN modulos USING (curso_id)
    UNION ALL SELECT request, 'aulas', aula_id FROM named JOIN ${course_lessons} USING (curso_id)
    UNION ALL SELECT request, 'progresso_aulas', id
              FROM named JOIN ${course_lessons} USING (curso_id) JOIN progresso_aulas USING (aula_id)
)
SELECT *, 'blocks' AS effect FROM blocking
UNION ALL SELECT *, 'deleted' FROM doomed ANTI JOIN blocking USING (request)
