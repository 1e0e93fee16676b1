-- The ten foreign keys of the stored rows.
SELECT 'cursos' AS table_name, id AS row_id, 'categoria_id' AS column_name, 'categorias' AS parent_table,
       categoria_id AS parent_id FROM cursos
UNION ALL SELECT 'cursos', id, 'instrutor_id', 'instrutores', instrutor_id FROM cursos
UNION ALL SELECT 'modulos', id, 'curso_id', 'cursos', curso_id FROM modulos
UNION ALL SELECT 'aulas', id, 'modulo_id', 'modulos', modulo_id FROM aulas
UNION ALL SELECT 'matriculas', id, 'aluno_id', 'alunos', aluno_id FROM matriculas
UNION ALL SELECT 'matriculas', id, 'curso_id', 'cursos', curso_id FROM matriculas
UNION ALL SELECT 'progresso_aulas', id, 'matricula_id', 'matriculas', matricula_id FROM progresso_aulas
UNION ALL SELECT 'progresso_aulas', id, 'aula_id', 'aulas', aula_id FROM progresso_aulas
UNION ALL SELECT 'avaliacoes', id, 'matricula_id', 'matriculas', matricula_id FROM avaliacoes
UNION ALL SELECT 'avaliacoes', id, 'curso_id', 'cursos', curso_id FROM avaliacoes
