SELECT cursos.titulo AS curso, modulos.ordem AS ordem_modulo, modulos.titulo AS modulo,
       aulas.ordem AS ordem_aula, aulas.titulo AS aula, tipo, duracao_minutos
FROM aulas JOIN modulos ON modulos.id = modulo_id JOIN cursos ON cursos.id = curso_id
WHERE curso_id = 1
