WITH words AS (
    SELECT DISTINCT text AS word, lower(translate(text, 'ςİ', 'σi')) AS term
    FROM call_log
    WHERE op = 'search_media' AND length(text) <= 128
), visible AS (
    SELECT id, title, tags FROM media WHERE end_at IS NULL OR published
)
SELECT word, id, title
FROM words
JOIN visible ON lower(translate(title, 'ςİ', 'σi')) LIKE '%' || term || '%' ESCAPE '\'
UNION
SELECT word, id, title
FROM words
JOIN (SELECT id, title, unnest(tags) AS tag FROM visible) ON lower(translate(tag, 'ςİ', 'σi')) = term
