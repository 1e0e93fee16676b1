WITH RECURSIVE clues AS (
    SELECT id, ['mail', regexp_replace(lower(email), '\+[^@]*@', '@')] AS clue FROM alunos
    UNION ALL
    SELECT id, [data_nascimento::VARCHAR, regexp_replace(trim(lower(nome), ' '), ' +', ' ', 'g')]
    FROM alunos WHERE data_nascimento <> DATE '1900-01-01'
), links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there FROM clues a JOIN clues b USING (clue) WHERE a.id <> b.id
), reached AS (
    SELECT id, id AS origin FROM alunos
    UNION SELECT there, origin FROM reached JOIN links ON here = id WHERE origin < there
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM reached GROUP BY id
