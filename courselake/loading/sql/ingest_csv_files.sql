SELECT tabela, count(*) AS n_lines, count(*) FILTER (is_malformed IS NULL) AS n_valid,
       count(*) FILTER (is_malformed) AS n_malformed, count(*) FILTER (NOT is_malformed) AS n_rejected
FROM linhas_csv
LEFT JOIN (SELECT linha_id, bool_or(rule = 'malformed') AS is_malformed FROM ${row_violations} GROUP BY ALL)
    USING (linha_id)
GROUP BY ALL
