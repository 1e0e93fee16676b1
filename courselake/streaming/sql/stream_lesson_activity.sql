SELECT aula_id, timezone('UTC', date_trunc('hour', timezone('UTC', ocorrido_em))) AS hour_start,
       count(*) AS n_submissions, count(*) FILTER (concluida) AS n_completed,
       count(*) FILTER (recebido_em > ocorrido_em + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM progresso_envios)
WHERE aula_id IS NOT NULL AND ocorrido_em IS NOT NULL
GROUP BY ALL
