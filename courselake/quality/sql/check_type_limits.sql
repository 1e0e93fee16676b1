SELECT linha_id, column_name, tabela, value FROM ${delivered_fields} WHERE value IS NOT NULL AND typed IS NULL
