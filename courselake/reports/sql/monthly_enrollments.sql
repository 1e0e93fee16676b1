SELECT strftime(data_matricula, '%Y-%m') AS mes, count(*) AS qtd
FROM matriculas
WHERE year(data_matricula) = 2024
GROUP BY mes
