SELECT alunos.id, nome, email, status, data_matricula
FROM alunos JOIN matriculas ON aluno_id = alunos.id AND curso_id = 1
