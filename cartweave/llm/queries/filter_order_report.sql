WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
        list_filter([
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN min(doc_id) OVER (PARTITION BY body) < doc_id THEN 'E' END
        ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), sequences AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS filters
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE len(list_distinct(filters)) = 5
), outcomes AS (
    SELECT *, list_contains(failed, filters[step]) AS fails,
        list_has_any(failed, filters[1:step - 1]) AS was_gone
    FROM judged, sequences, range(1, 6) AS steps (step)
)
SELECT part, array_to_string(filters, '') AS filter_order, step,
    count(*) FILTER (NOT fails AND NOT was_gone) AS kept,
    count(*) FILTER (fails AND NOT was_gone) AS removed,
    count(*) FILTER (fails AND was_gone) AS redundant,
    count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
    count(*) FILTER (fails AND NOT was_gone AND is_good) AS good_lost,
    count(*) FILTER (fails AND NOT was_gone AND is_toxic) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, filters[step]) AS BIGINT) AS shapley
FROM outcomes
GROUP BY part, filters, step
