WITH parents AS MATERIALIZED ${line_parents}
SELECT linha_id, rule, lote_id, tabela
FROM (
    SELECT linha_id, rule FROM ${row_violations}
    UNION SELECT linha_id, rule FROM ${check_unique_keys}
    UNION SELECT linha_id, 'foreign_key' FROM parents WHERE NOT has_parent
    UNION SELECT linha_id, 'review_course' FROM parents
          WHERE tabela = 'avaliacoes' AND parent_table = 'matriculas' AND v['curso_id']::BIGINT <> fact
    UNION SELECT linha_id, 'watch_time' FROM parents
          WHERE parent_table = 'aulas' AND v['tempo_assistido_minutos']::BIGINT > fact
) JOIN linhas_csv USING (linha_id)
