SELECT * FROM (
    SELECT 'matriculas' AS table_name, id AS row_id, id AS matricula_id FROM matriculas
    UNION ALL SELECT 'progresso_aulas', id, matricula_id FROM progresso_aulas
    UNION ALL SELECT 'avaliacoes', id, matricula_id FROM avaliacoes
)
WHERE matricula_id IN (SELECT id FROM matriculas WHERE status = 'cancelada' AND data_matricula < DATE '2024-01-01')
