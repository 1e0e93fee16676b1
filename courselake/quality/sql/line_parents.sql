-- Every readable foreign key of a well-formed line, with the stored row or the line that it resolves to.
WITH lines AS MATERIALIZED ${delivered_rows}, pointers AS (
    SELECT lines.*, parent_table, v[column_name]::BIGINT AS parent_id
    FROM lines JOIN (VALUES
        ('categoria_id', 'categorias'), ('instrutor_id', 'instrutores'), ('curso_id', 'cursos'),
        ('modulo_id', 'modulos'), ('aula_id', 'aulas'), ('aluno_id', 'alunos'), ('matricula_id', 'matriculas')
    ) targets(column_name, parent_table) ON v[column_name] IS NOT NULL
), first_lines AS (
    SELECT linha_id, lote_id, tabela, v['id']::BIGINT AS id,
           coalesce(v['duracao_minutos'], v['curso_id'])::BIGINT AS fact
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY lote_id, tabela, id ORDER BY linha_id) = 1
)
SELECT pointers.*, coalesce(kept.id, line.id) IS NOT NULL AS has_parent,
       if(kept.id IS NULL, line.linha_id, NULL) AS parent_line, if(kept.id IS NULL, line.fact, kept.fact) AS fact
FROM pointers
LEFT JOIN ${stored_rows} kept ON kept.tabela = parent_table AND kept.id = parent_id
LEFT JOIN first_lines line ON line.tabela = parent_table AND line.id = parent_id AND line.lote_id = pointers.lote_id
