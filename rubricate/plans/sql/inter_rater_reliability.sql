WITH
counted AS (
    SELECT *, count(*) OVER w AS n, avg(score) OVER w AS mean FROM ratings
    WINDOW w AS (PARTITION BY course_id, assignment_id, asset_id) QUALIFY n >= 2
),
squares AS (
    SELECT course_id, assignment_id, count(DISTINCT asset_id) AS submissions, count(*) AS ratings,
           sum((mean - grand_mean) ** 2) / (count(DISTINCT asset_id) - 1) AS ms_between,
           sum((score - mean) ** 2) / (count(*) - count(DISTINCT asset_id)) AS ms_within,
           (count(*) - sum(n) / count(*)) / (count(DISTINCT asset_id) - 1) AS m
    FROM (SELECT *, avg(score) OVER (PARTITION BY course_id, assignment_id) AS grand_mean
          FROM counted)
    GROUP BY ALL HAVING count(DISTINCT asset_id) >= 2
)
SELECT * EXCLUDE (m),
       CASE WHEN ms_between + (m - 1) * ms_within >= 1e-9
            THEN (ms_between - ms_within) / (ms_between + (m - 1) * ms_within) END AS icc
FROM squares
