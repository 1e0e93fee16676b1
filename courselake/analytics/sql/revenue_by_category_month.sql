SELECT ['category_month', 'category', 'month', 'total'][grouping(categoria, mes) + 1] AS level, categoria, mes,
       count(*) AS n_enrollments, count(DISTINCT aluno_id) AS n_students, sum(valor_pago) AS faturamento
FROM (
    SELECT nome AS categoria, strftime(data_matricula, '%Y-%m') AS mes, aluno_id, valor_pago
    FROM matriculas JOIN cursos ON cursos.id = curso_id JOIN categorias ON categorias.id = categoria_id
    WHERE status <> 'cancelada'
)
GROUP BY CUBE (categoria, mes)
HAVING count(*) > 0
