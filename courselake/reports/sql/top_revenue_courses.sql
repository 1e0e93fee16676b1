SELECT titulo, sum(revenue) AS receita
FROM ${course_figures}
WHERE revenue IS NOT NULL
GROUP BY titulo
ORDER BY receita DESC, titulo LIMIT 5
