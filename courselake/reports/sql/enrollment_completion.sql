SELECT nome AS aluno, titulo AS curso, (20000 * n_done + n_lessons) // (2 * n_lessons) * 0.01 AS perc_conclusao
FROM (SELECT *, (SELECT count(*) FROM progresso_aulas WHERE matricula_id = matriculas.id AND concluida) AS n_done
      FROM matriculas)
JOIN alunos ON alunos.id = aluno_id
JOIN ${course_figures} course ON course.id = curso_id
WHERE n_lessons > 0
