WITH left_out AS (
    SELECT course_id, assignment_id, asset_id, count(*) OVER w AS ratings,
           avg(share) OVER w AS mean_share, avg(share) OVER w >= 0.5 - 1e-9 AS passes, assessor_id,
           share,
           avg(share) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                            EXCLUDE CURRENT ROW) AS mean_without
    FROM shares WINDOW w AS (PARTITION BY course_id, assignment_id, asset_id)
)
SELECT * FROM left_out WHERE passes <> (mean_without >= 0.5 - 1e-9)
QUALIFY 1 = row_number() OVER (PARTITION BY course_id, assignment_id, asset_id
                               ORDER BY abs(share - mean_share) DESC, assessor_id)
