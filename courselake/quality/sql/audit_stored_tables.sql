WITH cell_faults AS (
    SELECT tabela AS table_name, row_id,
           CASE
               WHEN is_missing THEN if(nullable, NULL, 'required')
               WHEN length(rtrim(value, ' ')) > try_cast(kind AS INT) THEN 'type'
               WHEN column_name IN ('nome', 'titulo', 'especialidade') AND trim(value, ' ') = '' THEN 'blank'
               WHEN column_name = 'email'
                    AND NOT regexp_full_match(value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'email'
               WHEN column_name IN ('preco', 'valor_pago', 'tempo_assistido_minutos') AND number < 0 THEN 'range'
               WHEN column_name IN ('carga_horaria', 'ordem', 'duracao_minutos') AND number < 1 THEN 'range'
               WHEN column_name = 'nota' AND number NOT BETWEEN 1 AND 5 THEN 'range'
               WHEN column_name = 'data_nascimento'
                    AND value NOT BETWEEN '1900-01-01' AND '2024-08-31' THEN 'birth_date'
               WHEN column_name = 'nivel' AND value NOT IN ('iniciante', 'intermediario', 'avancado') THEN 'enum'
               WHEN column_name = 'tipo' AND value NOT IN ('video', 'texto', 'quiz') THEN 'enum'
               WHEN column_name = 'status' AND value NOT IN ('ativa', 'concluida', 'cancelada') THEN 'enum'
           END AS rule
    FROM (SELECT *, try_cast(value AS DOUBLE) AS number FROM ${stored_cells})
    JOIN ${declared_columns} USING (tabela, column_name)
)
(
    SELECT * FROM cell_faults WHERE rule IS NOT NULL
    UNION SELECT 'matriculas', id, 'date_order' FROM matriculas WHERE data_conclusao < data_matricula
    UNION SELECT 'progresso_aulas', id, 'completion_flag' FROM progresso_aulas
          WHERE concluida = (data_conclusao IS NULL)
    UNION SELECT table_name, row_id, 'foreign_key' FROM ${audit_foreign_keys} WHERE missing_id IS NOT NULL
    UNION SELECT 'avaliacoes', id, 'review_course' FROM ${audit_review_course} WHERE error = 'course_mismatch'
    UNION SELECT 'progresso_aulas', id, 'watch_time' FROM ${audit_watch_time} WHERE error = 'exceeds_duration'
)
UNION ALL SELECT tabela, id, 'primary_key' FROM ${stored_rows} QUALIFY count(id) OVER (PARTITION BY tabela, id) > 1
UNION ALL SELECT tabela, id, 'unique' FROM ${stored_rows} WHERE list_count(natural_key) = len(natural_key)
          QUALIFY count(*) OVER (PARTITION BY tabela, natural_key) > 1
