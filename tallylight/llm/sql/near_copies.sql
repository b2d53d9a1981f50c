WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i + 1 : i + 5], ' ')
                          FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM words
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, source) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT other, source FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(source) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
