-- Every stored row's id, its natural key as a list, and the value that its children must agree with.
SELECT 'categorias' AS tabela, id, [nome] AS natural_key, NULL::BIGINT AS fact FROM categorias
UNION ALL SELECT 'instrutores', id, [lower(email)], NULL FROM instrutores
UNION ALL SELECT 'cursos', id, NULL, NULL FROM cursos
UNION ALL SELECT 'modulos', id, [curso_id, ordem]::VARCHAR[], NULL FROM modulos
UNION ALL SELECT 'aulas', id, [modulo_id, ordem]::VARCHAR[], duracao_minutos FROM aulas
UNION ALL SELECT 'alunos', id, [lower(email)], NULL FROM alunos
UNION ALL SELECT 'matriculas', id, [aluno_id, curso_id]::VARCHAR[], curso_id FROM matriculas
UNION ALL SELECT 'progresso_aulas', id, [matricula_id, aula_id]::VARCHAR[], NULL FROM progresso_aulas
UNION ALL SELECT 'avaliacoes', id, [matricula_id]::VARCHAR[], NULL FROM avaliacoes
