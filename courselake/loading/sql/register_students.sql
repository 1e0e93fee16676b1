SELECT (SELECT coalesce(max(id), 0) FROM alunos) + row_number() OVER (ORDER BY linha_id) AS id, linha_id,
       v['nome'] AS nome, v['email'] AS email, v['data_nascimento']::DATE AS data_nascimento,
       TIMESTAMPTZ '2024-10-01 00:00:00+00' AS data_cadastro
FROM (
    SELECT * FROM ${sound_rows}
    WHERE tabela = 'alunos' AND lower(v['email']) NOT IN (SELECT lower(email) FROM alunos)
    QUALIFY linha_id = min(linha_id) OVER (PARTITION BY lower(v['email']))
)
