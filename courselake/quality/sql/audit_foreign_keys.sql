SELECT table_name, row_id, column_name, parent_id AS missing_id
FROM ${stored_pointers} ANTI JOIN ${stored_rows} ON tabela = parent_table AND id = parent_id
