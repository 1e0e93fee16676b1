SELECT linha_id, column_name, tabela,
       CASE
           WHEN column_name IN ('nome', 'titulo', 'especialidade') AND regexp_full_match(typed, ' +') THEN 'blank'
           WHEN column_name IN ('preco', 'valor_pago', 'tempo_assistido_minutos') AND number < 0 THEN 'range'
           WHEN column_name IN ('carga_horaria', 'ordem', 'duracao_minutos') AND number < 1 THEN 'range'
           WHEN column_name = 'nota' AND number NOT BETWEEN 1 AND 5 THEN 'range'
           WHEN column_name = 'data_nascimento' AND typed NOT BETWEEN '1900-01-01' AND '2024-08-31' THEN 'birth_date'
           WHEN column_name = 'nivel' AND typed NOT IN ('iniciante', 'intermediario', 'avancado') THEN 'enum'
           WHEN column_name = 'tipo' AND typed NOT IN ('video', 'texto', 'quiz') THEN 'enum'
           WHEN column_name = 'status' AND typed NOT IN ('ativa', 'concluida', 'cancelada') THEN 'enum'
       END AS rule,
       value
FROM (SELECT *, try_cast(typed AS DOUBLE) AS number FROM ${delivered_fields})
WHERE rule IS NOT NULL
