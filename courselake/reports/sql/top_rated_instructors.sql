SELECT instrutor, ((200 * sum(stars) + sum(n_reviews)) // (2 * sum(n_reviews)))::BIGINT * 0.01 AS media,
       sum(n_reviews)::BIGINT AS avaliacoes
FROM ${course_figures}
WHERE instrutor IS NOT NULL AND n_reviews > 0
GROUP BY instrutor
HAVING 2 * sum(stars) >= 9 * sum(n_reviews)
