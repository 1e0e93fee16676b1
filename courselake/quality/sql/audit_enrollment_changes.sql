WITH versions AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS till
    FROM (SELECT id, aluno_id, curso_id, 'insert' AS operacao, NULL::BIGINT AS since FROM matriculas
          UNION SELECT matricula_id, aluno_id, curso_id, operacao, mudanca_id FROM matriculas_mudancas)
), taken AS (
    SELECT mudanca_id FROM matriculas_mudancas JOIN versions other USING (aluno_id, curso_id)
    WHERE other.id <> matricula_id AND other.operacao <> 'delete'
      AND coalesce(since < mudanca_id, true) AND coalesce(mudanca_id < till, true)
), changes AS (
    SELECT *, coalesce(lag(operacao <> 'delete') OVER (PARTITION BY matricula_id ORDER BY mudanca_id),
                       matricula_id IN (SELECT id FROM matriculas)) AS was_present,
           aluno_id IN (SELECT id FROM alunos) OR aluno_id IS NULL AS has_student,
           curso_id IN (SELECT id FROM cursos) OR curso_id IS NULL AS has_course
    FROM (SELECT DISTINCT * FROM matriculas_mudancas)
)
SELECT * FROM (
    SELECT mudanca_id, matricula_id, operacao,
           unnest([
               if(operacao NOT IN ('insert', 'update', 'delete'), 'operation', NULL),
               if(operacao = 'insert' AND was_present, 'already_present', NULL),
               if(operacao <> 'insert' AND NOT was_present, 'not_present', NULL)
           ] || if(operacao = 'delete', [], [
               if(aluno_id IS NULL OR curso_id IS NULL OR data_matricula IS NULL OR status IS NULL
                  OR valor_pago IS NULL, 'required', NULL),
               if(data_conclusao < data_matricula, 'date_order', NULL),
               if(status NOT IN ('ativa', 'concluida', 'cancelada'), 'enum', NULL),
               if(valor_pago < 0, 'range', NULL),
               if(mudanca_id IN (FROM taken), 'unique', NULL),
               if(has_student AND has_course, NULL, 'foreign_key')
           ])) AS rule
    FROM changes
) WHERE rule IS NOT NULL
