-- uses: document_terms, item_terms
WITH phrases AS (
    SELECT item_id, least(len(terms), 10) AS size,
        unnest([array_to_string(terms[n:n + 9], ' ')
            FOR n IN range(1, greatest(len(terms) - 8, 2))]) AS phrase
    FROM item_terms
    WHERE len(terms) > 0
), passages AS (
    SELECT doc_id, size, unnest(range(1, len(terms) - size + 2)) AS place,
        unnest([array_to_string(terms[n:n + size - 1], ' ')
            FOR n IN range(1, len(terms) - size + 2)]) AS phrase
    FROM document_terms, (SELECT DISTINCT size FROM phrases)
), hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS word
    FROM passages JOIN phrases USING (size, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS words, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(terms) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM document_terms LEFT JOIN hits USING (doc_id)
