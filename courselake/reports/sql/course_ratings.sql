SELECT id, titulo, mean_rating AS media_avaliacoes, n_reviews AS qtd_avaliacoes FROM ${course_figures}
