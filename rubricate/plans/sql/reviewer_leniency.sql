SELECT course_id, assessor_id, count(*) AS ratings, avg(share) AS mean_share,
       count(gap) AS compared, avg(gap) AS leniency, avg(abs(gap)) AS mean_abs_gap
FROM (SELECT *, share - avg(share) OVER (
          PARTITION BY course_id, assignment_id, asset_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS gap
      FROM shares)
GROUP BY ALL
