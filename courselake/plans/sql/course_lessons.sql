-- Every lesson whose module exists, with its course and its place in teaching order.
SELECT aulas.id AS aula_id, curso_id, duracao_minutos,
       row_number() OVER (PARTITION BY curso_id ORDER BY modulos.ordem, aulas.ordem, aulas.id)::INT AS position
FROM aulas JOIN modulos ON modulos.id = modulo_id
