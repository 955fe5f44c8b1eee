-- uses: document_terms, item_terms
WITH corpus AS (
    SELECT count(*) FILTER (len(terms) > 0) AS n_docs, sum(len(terms)) AS n_terms
    FROM document_terms
), frequencies AS (
    SELECT doc_id, size, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, len(terms) AS size, unnest(terms) AS term FROM document_terms)
    GROUP BY doc_id, size, term
), contributions AS (
    SELECT doc_id, term,
        CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1))) AS BIGINT)
            * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * size * n_docs // n_terms))) AS part
    FROM frequencies, corpus
), scores AS (
    SELECT item_id, doc_id, CAST(sum(part) AS BIGINT) AS score
    FROM (SELECT item_id, unnest(terms) AS term FROM item_terms) JOIN contributions USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
