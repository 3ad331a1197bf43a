WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), triples AS (
    SELECT *, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM placed
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), counted AS (
    SELECT *, count(triple) OVER (PARTITION BY row_no, triple) > 1 AS repeated,
        count(*) OVER (PARTITION BY row_no, word) AS uses
    FROM triples
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 2 PRECEDING) AS in_repeat FROM counted
), word_figures AS (
    SELECT row_no, sum(length(word)) AS chars, count_if(in_repeat) AS repeats, max(uses) AS top_uses,
        count_if(regexp_matches(word, '\pL')) AS with_letter,
        count_if(word = upper(word) AND word <> lower(word)) AS shouted
    FROM covered
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0)::BIGINT AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars / n_words BETWEEN 3 AND 10
        AND n_symbols / n_words <= 0.1
        AND n_dup_lines / len(lines) <= 0.5
        AND with_letter / n_words >= 0.8
        AND shouted / n_words <= 0.5
        AND top_uses / n_words <= 0.3
        AND len(regexp_extract_all(body, '\n[ \t]*[-*•‣◦] ')) / len(lines) <= 0.8
        AND len(regexp_extract_all(body, '(?m)(\.\.\.|…)[ \t\r]*$')) / len(lines) <= 0.3
        AND len(regexp_extract_all(body, chr(65533))) / word_chars <= 0.01
        AND body NOT ILIKE '%lorem ipsum%' AS kept
FROM split LEFT JOIN word_figures USING (row_no)
