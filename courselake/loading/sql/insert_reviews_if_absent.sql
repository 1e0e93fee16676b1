SELECT matricula_id, (SELECT coalesce(max(id), 0) FROM avaliacoes) + row_number() OVER (ORDER BY linha_id) AS id,
       curso_id, v['nota']::SMALLINT AS nota, v['comentario'] AS comentario,
       (v['data_avaliacao'] || '+00')::TIMESTAMPTZ AS data_avaliacao
FROM (
    SELECT linha_id, v, id AS matricula_id, curso_id
    FROM ${sound_rows} JOIN matriculas ON id = v['matricula_id']::BIGINT AND curso_id = v['curso_id']::BIGINT
    WHERE tabela = 'avaliacoes' AND id NOT IN (SELECT matricula_id FROM avaliacoes)
    QUALIFY linha_id = min(linha_id) OVER (PARTITION BY id)
)
