SELECT id, nome, email
FROM alunos
WHERE id NOT IN (SELECT aluno_id FROM matriculas WHERE status = 'concluida' AND data_conclusao >= DATE '2024-02-29')
