WITH RECURSIVE rejected AS MATERIALIZED (SELECT DISTINCT linha_id FROM ${validate_deliveries}),
descent AS MATERIALIZED (SELECT linha_id, parent_line FROM ${line_parents}),
held AS (FROM rejected UNION SELECT descent.linha_id FROM descent JOIN held ON held.linha_id = parent_line)
SELECT linha_id, tabela,
       CASE WHEN linha_id IN (FROM rejected) THEN 'rejected' WHEN linha_id IN (FROM held) THEN 'orphaned'
            ELSE 'loaded' END AS outcome
FROM linhas_csv
