WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        CASE WHEN len(words) < 2 THEN words
            ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) END AS shingles
    FROM split
), members AS (
    SELECT row_no, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_no AS here, b.row_no AS there
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM sets
    UNION
    SELECT there, reached_id FROM reached JOIN links ON here = row_no
), components AS (
    SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN components USING (row_no)
