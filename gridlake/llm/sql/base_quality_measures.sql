WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
runs AS (
    SELECT
        doc_id,
        place,
        word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, place
    FROM runs
    WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeated_words AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeats)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*%&|<>\x24]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated_words USING (doc_id)
