SELECT envio_id, sent.matricula_id, sent.ocorrido_em,
       CASE WHEN mudanca_id IS NULL THEN matriculas.status WHEN operacao = 'delete' THEN 'deleted'
            ELSE change.status END AS state,
       mudanca_id
FROM progresso_envios sent
LEFT JOIN matriculas ON matriculas.id = sent.matricula_id
LEFT JOIN matriculas_mudancas change
    ON change.matricula_id = sent.matricula_id AND change.ocorrido_em <= sent.ocorrido_em
WHERE sent.ocorrido_em IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY envio_id ORDER BY mudanca_id DESC) = 1 AND state IN ('cancelada', 'deleted')
