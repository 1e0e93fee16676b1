-- Every value of the nine tables as text, with a flag for null.
SELECT tabela, row_id, column_name, cell.value AS value, cell.value IS NULL AS is_missing
FROM (UNPIVOT (
    SELECT 'categorias' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM categorias
    UNION ALL BY NAME SELECT 'instrutores' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM instrutores
    UNION ALL BY NAME SELECT 'cursos' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM cursos
    UNION ALL BY NAME SELECT 'modulos' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM modulos
    UNION ALL BY NAME SELECT 'aulas' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM aulas
    UNION ALL BY NAME SELECT 'alunos' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM alunos
    UNION ALL BY NAME SELECT 'matriculas' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM matriculas
    UNION ALL BY NAME SELECT 'avaliacoes' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM avaliacoes
    UNION ALL BY NAME
    SELECT 'progresso_aulas' AS tabela, id AS row_id, {value: COLUMNS(*)::VARCHAR} FROM progresso_aulas
) ON COLUMNS(* EXCLUDE (tabela, row_id)) INTO NAME column_name VALUE cell)
