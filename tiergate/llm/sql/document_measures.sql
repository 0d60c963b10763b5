WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT row_id, first_word, string_agg(word, ' ') OVER five AS phrase
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS first_word FROM split)
    WINDOW five AS (PARTITION BY row_id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeated AS (
    SELECT row_id, first_word FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
),
covered AS (
    SELECT row_id, count(DISTINCT word) AS n
    FROM (SELECT row_id, unnest(range(first_word, first_word + 5)) AS word FROM repeated)
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
