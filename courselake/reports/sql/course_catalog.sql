SELECT id, titulo, categoria, instrutor, nivel, preco
FROM ${course_figures}
WHERE categoria IS NOT NULL AND instrutor IS NOT NULL
