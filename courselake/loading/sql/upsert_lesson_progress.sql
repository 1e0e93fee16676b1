WITH winners AS (
    SELECT matricula_id, aula_id, concluida, data_conclusao, tempo_assistido_minutos
    FROM progresso_envios JOIN aulas ON aulas.id = aula_id
    WHERE ocorrido_em IS NOT NULL AND concluida = (data_conclusao IS NOT NULL)
      AND tempo_assistido_minutos BETWEEN 0 AND duracao_minutos
      AND matricula_id IN (SELECT id FROM matriculas UNION SELECT matricula_id FROM matriculas_mudancas)
    QUALIFY row_number() OVER (PARTITION BY matricula_id, aula_id ORDER BY ocorrido_em DESC, envio_id DESC) = 1
)
SELECT winners.*, if(id IS NULL, 'inserted', 'updated') AS action
FROM winners LEFT JOIN progresso_aulas USING (matricula_id, aula_id)
UNION ALL
SELECT * EXCLUDE (id), 'kept' FROM progresso_aulas ANTI JOIN winners USING (matricula_id, aula_id)
