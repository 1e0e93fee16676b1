SELECT tabela AS table_name, column_name, count(row_id) AS n_rows, count(row_id) FILTER (is_missing) AS n_nulls,
       count(DISTINCT value) AS n_distinct,
       if(kind SIMILAR TO 'string|\d+', coalesce(sum(length(value)), 0), NULL)::BIGINT AS n_chars
FROM ${declared_columns} LEFT JOIN ${stored_cells} USING (tabela, column_name)
GROUP BY tabela, column_name, kind
