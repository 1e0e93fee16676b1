SELECT strftime(data_matricula, '%Y-%m') AS mes, categoria_id, count(*) AS qtd,
       coalesce(sum(valor_pago), 0) AS total_paid
FROM (SELECT DISTINCT * FROM matriculas_mudancas) JOIN cursos ON id = curso_id
WHERE operacao = 'insert' AND data_matricula IS NOT NULL
GROUP BY ALL
