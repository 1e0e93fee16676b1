SELECT linha_id, tabela, value AS email
FROM ${delivered_fields}
WHERE column_name = 'email' AND NOT regexp_full_match(value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
