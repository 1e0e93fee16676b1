SELECT categoria, sum(revenue) AS faturamento
FROM ${course_figures}
WHERE categoria IS NOT NULL AND revenue IS NOT NULL
GROUP BY categoria
