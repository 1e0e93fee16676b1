SELECT *, sum(n_bad) OVER (PARTITION BY lote_id) = 0 AS committed, if(committed, n_lines, 0) AS n_written
FROM (
    SELECT lote_id, tabela, count(*) AS n_lines, count(bad.linha_id) AS n_bad
    FROM linhas_csv LEFT JOIN (SELECT DISTINCT linha_id FROM ${validate_deliveries}) bad USING (linha_id)
    GROUP BY ALL
)
