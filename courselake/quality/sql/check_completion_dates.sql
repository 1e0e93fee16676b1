WITH fields AS MATERIALIZED ${delivered_fields}
SELECT linha_id, tabela,
       CASE
           WHEN tabela = 'matriculas' THEN if(ending.typed < other.typed, 'ends_before_start', NULL)
           WHEN other.typed = 'true' AND ending.value IS NULL THEN 'completed_without_time'
           WHEN other.typed = 'false' AND ending.typed IS NOT NULL THEN 'time_without_completion'
       END AS problem
FROM fields ending JOIN fields other USING (linha_id, tabela)
WHERE ending.column_name = 'data_conclusao' AND other.column_name IN ('data_matricula', 'concluida')
  AND problem IS NOT NULL
