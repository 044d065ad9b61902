WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
                  if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
                  if(rank() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) > 1, 'E', ''))
               AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
),
steps AS (
    SELECT array_to_string(chosen, '') AS filter_order, step::INTEGER AS step,
           chosen[step] AS letter, chosen[:step - 1] AS earlier
    FROM (SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS chosen
          FROM letters a, letters b, letters c, letters d, letters e),
         range(1, 6) AS numbers(step)
    WHERE list_unique(chosen) = 5
),
counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM (SELECT *, contains(failed, letter) AS fails,
                 list_has_any(string_split(failed, ''), earlier) AS gone
          FROM failures, steps)
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
