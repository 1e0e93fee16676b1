SELECT categoria_id, (row_number() OVER (PARTITION BY categoria_id ORDER BY revenue DESC, id))::INT AS position,
       id AS curso_id, titulo, revenue AS receita,
       ((20000 * cents + all_cents) // nullif(2 * all_cents, 0))::BIGINT * 0.01 AS share_perc
FROM (
    SELECT *, (revenue * 100)::HUGEINT AS cents, sum(cents) OVER (PARTITION BY categoria_id) AS all_cents
    FROM ${course_figures}
    WHERE categoria IS NOT NULL AND revenue IS NOT NULL
)
QUALIFY position <= 3
