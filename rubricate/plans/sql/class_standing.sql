SELECT *, count(*) OVER class AS class_size, rank() OVER from_top AS place,
       50.0 * (rank() OVER from_bottom + count(*) OVER class - rank() OVER from_top)
           / count(*) OVER class AS percentile
FROM (SELECT course_id, assignment_id, asset_id, count(*) AS ratings, avg(score) AS mean_score
      FROM ratings GROUP BY ALL)
WINDOW class AS (PARTITION BY course_id, assignment_id),
       from_top AS (PARTITION BY course_id, assignment_id ORDER BY round(mean_score, 6) DESC),
       from_bottom AS (PARTITION BY course_id, assignment_id ORDER BY round(mean_score, 6))
