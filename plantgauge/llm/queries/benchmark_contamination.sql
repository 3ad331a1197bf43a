WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM texts
), placed AS (
    SELECT row_no, is_item, id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), runs AS (
    SELECT row_no, is_item, id, n, list(word) OVER ahead AS words
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT row_no, is_item, id, array_to_string(words[1:width], ' ') AS shingle
    FROM runs, widths
    WHERE len(words) >= width AND (NOT is_item OR width = least(n, 5))
), items AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS n_shingles FROM shingles WHERE is_item
)
SELECT doc.id AS doc_id, item.id AS item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles AS doc JOIN items AS item USING (shingle)
WHERE NOT doc.is_item
GROUP BY doc.row_no, doc.id, item.row_no, item.id, n_shingles
HAVING 100 * count(*) >= 80 * n_shingles
