WITH versions AS (
    SELECT id AS matricula_id, NULL::BIGINT AS mudanca_id, false AS deleted, status, valor_pago,
           NULL::TIMESTAMPTZ AS valid_from
    FROM matriculas
    UNION
    SELECT matricula_id, mudanca_id, operacao = 'delete' AS deleted, if(deleted, NULL, status),
           if(deleted, NULL, valor_pago), ocorrido_em
    FROM matriculas_mudancas
), turns AS (
    SELECT * FROM versions
    WINDOW in_order AS (PARTITION BY matricula_id ORDER BY mudanca_id NULLS FIRST)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER in_order OR status IS DISTINCT FROM lag(status) OVER in_order
         OR valor_pago IS DISTINCT FROM lag(valor_pago) OVER in_order
)
SELECT matricula_id, (row_number() OVER in_order)::INT AS version, deleted, status, valor_pago, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY matricula_id ORDER BY mudanca_id NULLS FIRST)
