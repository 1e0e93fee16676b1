-- The delivered rows that break no row rule.
SELECT * FROM ${delivered_rows} ANTI JOIN ${row_violations} USING (linha_id)
