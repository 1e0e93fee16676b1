SELECT titulo, completion_perc AS taxa_perc FROM ${course_figures} WHERE 10 * n_completions < 3 * n_possible
