SELECT curso_id, count(*) AS n_enrollments, count(*) FILTER (status = 'ativa') AS matriculas_ativas,
       coalesce(sum(valor_pago) FILTER (status <> 'cancelada'), 0) AS faturamento
FROM ${merge_enrollment_changes}
WHERE curso_id IS NOT NULL
GROUP BY ALL
