-- The columns of benchmark_contamination but the spans, from a join instead of an automaton.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
places AS (
    SELECT is_item, id, start, words[start] AS word, words[start:start + 12] AS ahead
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts)
),
hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.start, doc.start + len(item.ahead))) AS place
    FROM places AS doc JOIN places AS item USING (word)
    WHERE NOT doc.is_item AND item.is_item AND (item.start = 1 OR len(item.ahead) = 13)
        AND doc.ahead[1:len(item.ahead)] = item.ahead
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
