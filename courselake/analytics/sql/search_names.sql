WITH pieces AS (
    SELECT *, list_distinct(flatten([
        [substr('  ' || word || ' ', i, 3) FOR i IN range(1, length(word) + 2)]
        FOR word IN regexp_extract_all(lower(nome), '[\p{L}\p{Nd}]+')
    ])) AS trigrams
    FROM (
        SELECT 'alunos' AS table_name, id, nome FROM alunos
        UNION ALL SELECT 'instrutores', id, nome FROM instrutores
        UNION ALL SELECT 'categorias', id, nome FROM categorias
        UNION ALL SELECT 'search', NULL, 'Brelina Tavorin'
    )
)
SELECT table_name, id, nome, n_shared / n_either AS similarity
FROM (
    SELECT *, len(list_intersect(trigrams, wanted)) AS n_shared, len(list_distinct(trigrams || wanted)) AS n_either
    FROM (SELECT *, (SELECT trigrams FROM pieces WHERE id IS NULL) AS wanted FROM pieces WHERE id IS NOT NULL)
)
WHERE 10 * n_shared >= 3 * n_either
