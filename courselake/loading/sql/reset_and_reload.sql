SELECT tabela AS table_name, count(id) AS rows_before,
       if(tabela IN ('categorias', 'instrutores', 'alunos'), rows_before, 0) AS rows_after, rows_after AS distinct_ids,
       if(rows_after > 0, 1, NULL)::BIGINT AS min_id, nullif(rows_after, 0) AS max_id
FROM (SELECT DISTINCT tabela FROM ${declared_columns}) LEFT JOIN ${stored_rows} USING (tabela)
GROUP BY tabela
