WITH people AS MATERIALIZED (
    SELECT id AS aluno_id, group_id FROM ${duplicate_student_groups} WHERE group_size > 1
), enrollments AS MATERIALIZED (
    SELECT id, aluno_id AS parent, group_id AS heir,
           first(id) OVER (PARTITION BY group_id, curso_id ORDER BY status <> 'concluida', status <> 'ativa', id) AS stayer
    FROM matriculas JOIN people USING (aluno_id)
), folded AS (
    SELECT 'matriculas' AS table_name, * FROM enrollments
    UNION ALL
    SELECT 'progresso_aulas', p.id, e.id, stayer,
           first(p.id) OVER (PARTITION BY stayer, aula_id ORDER BY concluida DESC, tempo_assistido_minutos DESC, p.id)
    FROM progresso_aulas p JOIN enrollments e ON e.id = matricula_id
    UNION ALL
    SELECT 'avaliacoes', a.id, e.id, stayer, first(a.id) OVER (PARTITION BY stayer ORDER BY data_avaliacao DESC, a.id)
    FROM avaliacoes a JOIN enrollments e ON e.id = matricula_id
)
SELECT 'alunos' AS table_name, aluno_id AS row_id, 'removed' AS action, group_id AS target_id
FROM people WHERE aluno_id <> group_id
UNION ALL SELECT table_name, id, 'removed', stayer FROM folded WHERE id <> stayer
UNION ALL SELECT table_name, id, 'moved', heir FROM folded WHERE id = stayer AND parent <> heir
