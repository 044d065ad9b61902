SELECT course_id, assignment_id, assessor_id, asset_id, count(DISTINCT seq) AS listings,
       max(match_no) AS assessments, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT [workflow_state]) > 1 AS states_differ,
       count(DISTINCT score) FILTER (isfinite(score)) > 1 AS scores_differ
FROM slots WHERE assessor_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
