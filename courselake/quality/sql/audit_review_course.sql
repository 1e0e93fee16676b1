SELECT review.id, matricula_id, review.curso_id, matriculas.curso_id AS enrollment_curso_id,
       if(matriculas.id IS NULL, 'enrollment_missing', 'course_mismatch') AS error
FROM avaliacoes review LEFT JOIN matriculas ON matriculas.id = matricula_id
WHERE matriculas.curso_id IS DISTINCT FROM review.curso_id
