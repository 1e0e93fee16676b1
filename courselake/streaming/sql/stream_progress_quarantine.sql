SELECT DISTINCT * FROM (
    SELECT envio_id,
           unnest([
               if(matricula_id IS NULL OR aula_id IS NULL OR concluida IS NULL OR tempo_assistido_minutos IS NULL,
                  'required', NULL),
               if(tempo_assistido_minutos < 0, 'range', NULL),
               if(concluida = (data_conclusao IS NULL), 'completion_flag', NULL),
               if(aula_id IS NOT NULL AND aulas.id IS NULL, 'lesson_missing', NULL),
               if(tempo_assistido_minutos > duracao_minutos, 'watch_time', NULL)
           ]) AS rule,
           recebido_em
    FROM progresso_envios LEFT JOIN aulas ON aulas.id = aula_id
) WHERE rule IS NOT NULL
