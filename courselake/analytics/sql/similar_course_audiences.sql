WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY curso_id) AS size FROM (SELECT DISTINCT curso_id, aluno_id FROM matriculas)
)
SELECT a.curso_id AS curso_a, b.curso_id AS curso_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM audience a JOIN audience b ON a.aluno_id = b.aluno_id AND a.curso_id < b.curso_id
GROUP BY a.curso_id, b.curso_id, a.size, b.size
HAVING 5 * count(*) >= a.size + b.size - count(*)
