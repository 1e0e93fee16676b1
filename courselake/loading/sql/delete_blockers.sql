SELECT parent_table, parent_id, table_name AS child_table, count(*) AS n_children, min(row_id) AS first_child_id
FROM ${stored_pointers} SEMI JOIN ${stored_rows} ON tabela = parent_table AND id = parent_id
WHERE table_name IN ('cursos', 'matriculas') OR (table_name = 'avaliacoes' AND parent_table = 'cursos')
GROUP BY ALL
