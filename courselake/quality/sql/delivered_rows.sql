-- One row per well-formed line, with its typed values by column name.
SELECT linha_id, lote_id, tabela, map_from_entries(list((column_name, typed))) AS v
FROM ${delivered_fields}
GROUP BY ALL
