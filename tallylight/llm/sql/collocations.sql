WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
               '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[start : start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)])
               AS phrase
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
), counts AS (
    SELECT lang, phrase, size, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM counts
), weakest AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[1 : k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest w
WHERE NOT EXISTS (
    SELECT 1 FROM counts longer
    WHERE longer.lang = w.lang AND longer.f = w.a AND longer.phrase <> w.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || w.phrase || ' '))
QUALIFY rank <= 2000
