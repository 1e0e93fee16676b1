SELECT linha_id, 'malformed' AS rule FROM linhas_csv ANTI JOIN ${delivered_fields} USING (linha_id)
UNION SELECT linha_id, 'required' FROM ${check_required_fields}
UNION SELECT linha_id, 'type' FROM ${check_type_limits}
UNION SELECT linha_id, rule FROM ${check_value_domains}
UNION SELECT linha_id, 'email' FROM ${check_email_format}
UNION SELECT linha_id, if(tabela = 'matriculas', 'date_order', 'completion_flag') FROM ${check_completion_dates}
