SELECT linha_id, column_name, tabela FROM ${delivered_fields} WHERE value IS NULL AND NOT nullable
