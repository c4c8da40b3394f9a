WITH texts AS (SELECT doc_id, ${plain_words} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, ${plain_words} AS words FROM benchmark),
windows AS (
    SELECT
        item_id,
        least(len(words), 13) AS size,
        unnest(
            [array_to_string(words[i + 1 : i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]
        ) AS passage
    FROM items
    WHERE len(words) > 0
),
single_words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
runs AS (
    SELECT
        doc_id,
        place,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS run
    FROM single_words
),
passages AS (
    SELECT doc_id, place, size, array_to_string(run[1 : size], ' ') AS passage
    FROM runs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (size, passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
