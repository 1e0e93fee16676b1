SELECT mudanca_id, change.matricula_id, change.ocorrido_em AS enrolled_at, count(DISTINCT envio_id) AS n_submissions,
       min(sent.ocorrido_em) AS first_activity_at
FROM matriculas_mudancas change
LEFT JOIN progresso_envios sent
    ON sent.matricula_id = change.matricula_id
   AND sent.ocorrido_em >= change.ocorrido_em AND sent.ocorrido_em < change.ocorrido_em + INTERVAL 24 HOUR
WHERE operacao = 'insert'
GROUP BY ALL
