SELECT status, curso_id, count(*) AS n_rows, min(data_matricula) AS first_date, max(data_matricula) AS last_date,
       sum(valor_pago) AS total_paid
FROM matriculas
GROUP BY ALL
