SELECT course_id, assignment_id, bin, count(*) FILTER (own_bin = bin) AS ratings,
       count(*) FILTER (own_bin <= bin) / count(*) AS cumulative_share
FROM (SELECT *, least(greatest(floor(10 * share + 1e-9), 0), 9) AS own_bin, unnest(range(10)) AS bin
      FROM shares)
GROUP BY course_id, assignment_id, bin
