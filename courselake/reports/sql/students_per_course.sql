SELECT id, titulo, n_students AS alunos_matriculados FROM ${course_figures}
