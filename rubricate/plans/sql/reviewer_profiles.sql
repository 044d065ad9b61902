SELECT assessor_id, avg(share) AS mean_share, stddev_pop(share) AS sd_share,
       count(*) FILTER (len([i FOR i IN items IF regexp_matches(i.comments, '[^ \t\r\n]')]) > 0)
           / count(*) AS comment_rate
FROM shares GROUP BY assessor_id HAVING count(*) >= 3
