SELECT tabela AS table_name, column_name, position, if(kind IN ('80', '100', '150'), 'string', kind) AS data_type,
       count(is_missing) AS n_rows, count(*) FILTER (is_missing) AS n_nulls
FROM ${declared_columns} LEFT JOIN ${stored_cells} USING (tabela, column_name)
GROUP BY ALL
