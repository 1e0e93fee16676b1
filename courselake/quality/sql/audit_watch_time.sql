SELECT progress.id, aula_id, tempo_assistido_minutos, duracao_minutos,
       if(aulas.id IS NULL, 'lesson_missing', 'exceeds_duration') AS error
FROM progresso_aulas progress LEFT JOIN aulas ON aulas.id = aula_id
WHERE aulas.id IS NULL OR tempo_assistido_minutos > duracao_minutos
