SELECT alunos.id, nome, email, status, data_matricula
FROM alunos JOIN matriculas ON aluno_id = alunos.id
WHERE curso_id IN (SELECT id FROM cursos WHERE contains(lower(titulo), 'ateliê'))
