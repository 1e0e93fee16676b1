SELECT (SELECT count(*) FROM alunos) AS total_alunos, (SELECT count(*) FROM cursos) AS total_cursos,
       count(*) FILTER (status = 'ativa') AS matriculas_ativas,
       sum(valor_pago) FILTER (status <> 'cancelada') AS receita_total
FROM matriculas
