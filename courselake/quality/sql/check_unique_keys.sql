WITH line_keys AS (
    SELECT linha_id, tabela, unnest(['primary_key', 'unique']) AS rule,
           unnest([[v['id']], CASE
               WHEN tabela = 'categorias' THEN [v['nome']]
               WHEN tabela IN ('alunos', 'instrutores') THEN [lower(v['email'])]
               WHEN tabela = 'modulos' THEN [v['curso_id'], v['ordem']]
               WHEN tabela = 'aulas' THEN [v['modulo_id'], v['ordem']]
               WHEN tabela = 'matriculas' THEN [v['aluno_id'], v['curso_id']]
               WHEN tabela = 'progresso_aulas' THEN [v['matricula_id'], v['aula_id']]
               WHEN tabela = 'avaliacoes' THEN [v['matricula_id']]
           END]) AS key
    FROM ${delivered_rows}
), taken AS (
    SELECT DISTINCT tabela, unnest(['primary_key', 'unique']) AS rule, unnest([[id::VARCHAR], natural_key]) AS key
    FROM ${stored_rows}
)
SELECT linha_id, rule, tabela, count(*) OVER (PARTITION BY tabela, rule, key) AS n_lines,
       taken.key IS NOT NULL AS in_stored
FROM line_keys LEFT JOIN taken USING (tabela, rule, key)
WHERE list_count(key) = len(key)
QUALIFY n_lines > 1 OR in_stored
