WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 1, 2))])
           AS shingle
    FROM split WHERE len(words) > 0
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY here, there, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT there, origin FROM reached JOIN links ON here = doc_id WHERE origin < there
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
