SELECT * FROM matriculas WHERE id NOT IN (SELECT matricula_id FROM matriculas_mudancas)
UNION ALL
SELECT matricula_id, aluno_id, curso_id, data_matricula, data_conclusao, status, valor_pago
FROM matriculas_mudancas
QUALIFY row_number() OVER (PARTITION BY matricula_id ORDER BY mudanca_id DESC) = 1 AND operacao <> 'delete'
