SELECT linha_id, v['id']::BIGINT AS id, v['aluno_id']::BIGINT AS aluno_id, v['curso_id']::BIGINT AS curso_id,
       v['data_matricula']::DATE AS data_matricula, v['data_conclusao']::DATE AS data_conclusao,
       v['status'] AS status, v['valor_pago']::DECIMAL(10, 2) AS valor_pago
FROM ${sound_rows}
WHERE tabela = 'matriculas'
