WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY curso_id) AS size
    FROM (SELECT DISTINCT curso_id, aluno_id FROM matriculas WHERE status <> 'cancelada')
)
SELECT a.curso_id, (row_number() OVER (PARTITION BY a.curso_id ORDER BY count(*) DESC, b.curso_id))::INT AS position,
       b.curso_id AS other_curso_id, count(*) AS n_shared,
       count(*) * (SELECT count(DISTINCT aluno_id) FROM audience) / (a.size * b.size) AS lift
FROM audience a JOIN audience b ON a.aluno_id = b.aluno_id AND a.curso_id <> b.curso_id
GROUP BY a.curso_id, b.curso_id, a.size, b.size
QUALIFY position <= 5
