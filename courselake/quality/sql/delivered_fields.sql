-- One row per field of a well-formed line. value is its unquoted text, and typed is that text in its type's own
-- spelling, or null if it does not read.
WITH records AS (
    SELECT linha_id, lote_id, tabela, regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS pieces
    FROM linhas_csv
    WHERE regexp_full_match(texto || ',', '(("([^"]|"")*"|[^,"]*),)*')
), texts AS (
    SELECT * EXCLUDE (piece), nullif(if(prefix(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '') AS value
    FROM (SELECT linha_id, lote_id, tabela, len(pieces) AS width, unnest(pieces) AS piece,
                 generate_subscripts(pieces, 1) AS position
          FROM records)
)
SELECT linha_id, lote_id, tabela, column_name, nullable, value,
       CASE
           WHEN kind = 'string' THEN value
           WHEN kind IN ('80', '100', '150') THEN if(length(rtrim(value, ' ')) <= try_cast(kind AS INT), value, NULL)
           WHEN kind = 'boolean' THEN if(value IN ('true', 'false'), value, NULL)
           WHEN kind LIKE '%int' AND NOT regexp_full_match(value, '-?[0-9]+') THEN NULL
           WHEN kind = 'bigint' THEN try_cast(value AS BIGINT)::VARCHAR
           WHEN kind = 'int' THEN try_cast(value AS INT)::VARCHAR
           WHEN kind = 'smallint' THEN try_cast(value AS SMALLINT)::VARCHAR
           WHEN kind LIKE 'decimal%' AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN
               try_cast(round(try_cast(regexp_extract(value, '-?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(30, 3)), 2)
                        AS DECIMAL(10, 2))::VARCHAR
           WHEN kind = 'date' AND regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN
               if(try_cast(value AS DATE)::VARCHAR = value, value, NULL)
           WHEN kind = 'timestamp' AND regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN
               if(try_cast(value AS TIMESTAMP)::VARCHAR = value, value, NULL)
       END AS typed
FROM texts JOIN ${declared_columns} USING (tabela, width, position)
