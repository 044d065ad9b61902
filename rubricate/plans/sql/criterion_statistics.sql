SELECT rubric_id, criterion_id, c.description, c.max_points, count(points) AS scored,
       avg(points) AS mean_points, median(points) AS median_points,
       stddev_samp(points) AS sd_points,
       count(*) FILTER (isfinite(c.max_points) AND points >= c.max_points) AS full_marks
FROM criteria c LEFT JOIN criterion_values USING (rubric_id, criterion_id) GROUP BY ALL
