WITH pauses AS (
    SELECT *, ocorrido_em > lag(ocorrido_em) OVER (PARTITION BY matricula_id ORDER BY ocorrido_em) + INTERVAL 30 MINUTE
              AS follows_pause
    FROM (SELECT DISTINCT * FROM progresso_envios)
    WHERE matricula_id IS NOT NULL AND ocorrido_em IS NOT NULL
)
SELECT matricula_id, min(ocorrido_em) AS started_at, max(ocorrido_em) AS ended_at, count(*) AS n_submissions,
       count(DISTINCT aula_id) AS n_lessons
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY matricula_id ORDER BY ocorrido_em) AS n_pauses
      FROM pauses)
GROUP BY matricula_id, n_pauses
