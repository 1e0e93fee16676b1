SELECT calendar.categoria_id, day, count(status) AS n_open
FROM (SELECT id AS categoria_id, DATE '2024-01-01' + unnest(range(244))::INT AS day FROM categorias) calendar
LEFT JOIN (matriculas JOIN cursos ON cursos.id = curso_id)
    ON cursos.categoria_id = calendar.categoria_id AND day >= data_matricula
   AND day <= CASE status WHEN 'ativa' THEN DATE 'infinity' WHEN 'concluida' THEN data_conclusao END
GROUP BY ALL
