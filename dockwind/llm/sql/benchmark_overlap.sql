WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), starts AS (
    SELECT is_item, id, len(words) AS n, at_word, words[at_word:at_word + 9] AS ahead
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS at_word FROM worded)
), windows AS (
    SELECT id AS item_id, ahead FROM starts WHERE is_item AND len(ahead) = least(n, 10)
), hits AS (
    SELECT s.id, w.item_id, unnest(range(s.at_word, s.at_word + len(w.ahead))) AS word
    FROM starts s JOIN windows w ON s.ahead[1] = w.ahead[1] AND s.ahead[1:len(w.ahead)] = w.ahead
    WHERE NOT s.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
