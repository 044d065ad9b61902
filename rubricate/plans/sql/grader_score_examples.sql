SELECT asset_id AS submission_id, peer_share, score / points_possible AS grader_share,
       asset_id % 5 = 0 AS held_out
FROM (SELECT asset_id, avg(share) AS peer_share FROM shares GROUP BY ALL)
LEFT JOIN graded USING (asset_id)
WHERE asset_id IN (SELECT id FROM submissions)
