SELECT course_id, assignment_id, asset_id, count(*) AS ratings, avg(share) AS mean_share,
       count(z) AS standardized, avg(z) AS mean_z
FROM (SELECT *, CASE WHEN count(*) OVER w >= 3 AND stddev_samp(share) OVER w >= 1e-6
                     THEN (share - avg(share) OVER w) / stddev_samp(share) OVER w END AS z
      FROM shares WINDOW w AS (PARTITION BY course_id, assessor_id))
GROUP BY ALL
