WITH RECURSIVE pointers AS MATERIALIZED ${stored_pointers}, removed AS (
    SELECT * FROM ${audit_stored_tables}
    UNION
    SELECT child.table_name, child.row_id, 'parent_set_aside'
    FROM pointers child JOIN removed ON removed.table_name = parent_table AND removed.row_id = parent_id
)
SELECT * FROM removed
