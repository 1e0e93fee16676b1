WITH allowed AS (
    SELECT id AS curso_id, preco, unnest(range(21)) AS d FROM cursos
), amounts AS (
    SELECT *, (preco * 100)::BIGINT * (100 - d) AS exact,
           (exact // 100 + (exact % 100 > 50 OR exact % 200 = 150)::INT) * 0.01 AS amount
    FROM allowed
)
SELECT id AS matricula_id, preco, valor_pago, (min(d) FILTER (amount = valor_pago))::INT AS discount_perc,
       CASE WHEN discount_perc IS NOT NULL THEN 'ok' WHEN valor_pago > preco THEN 'overpaid'
            WHEN valor_pago < min(amount) THEN 'underpaid' ELSE 'odd_amount' END AS verdict
FROM matriculas JOIN amounts USING (curso_id)
GROUP BY id, preco, valor_pago
