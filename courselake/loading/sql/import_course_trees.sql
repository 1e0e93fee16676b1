WITH counting AS MATERIALIZED (
    SELECT linha_id, lote_id, tabela, v['id']::BIGINT AS old_id,
           coalesce(v['curso_id'], v['modulo_id'])::BIGINT AS parent
    FROM ${sound_rows}
    QUALIFY linha_id = min(linha_id) OVER (PARTITION BY lote_id, tabela, old_id)
), new_courses AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM cursos) + row_number() OVER (ORDER BY linha_id) AS new_id,
           NULL::BIGINT AS new_parent_id
    FROM counting WHERE tabela = 'cursos'
), new_modules AS (
    SELECT line.*, (SELECT coalesce(max(id), 0) FROM modulos) + row_number() OVER (ORDER BY line.linha_id) AS new_id,
           up.new_id AS new_parent_id
    FROM counting line JOIN new_courses up ON up.lote_id = line.lote_id AND up.old_id = line.parent
    WHERE line.tabela = 'modulos'
), new_lessons AS (
    SELECT line.*, (SELECT coalesce(max(id), 0) FROM aulas) + row_number() OVER (ORDER BY line.linha_id) AS new_id,
           up.new_id AS new_parent_id
    FROM counting line JOIN new_modules up ON up.lote_id = line.lote_id AND up.old_id = line.parent
    WHERE line.tabela = 'aulas'
)
SELECT linha_id, tabela, old_id, new_id, new_parent_id
FROM (FROM new_courses UNION ALL FROM new_modules UNION ALL FROM new_lessons)
