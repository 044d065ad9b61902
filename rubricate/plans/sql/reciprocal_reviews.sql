WITH given AS (
    SELECT course_id, assignment_id, assessor_id, user_id, avg(share) AS share FROM shares
    GROUP BY ALL
)
SELECT a.course_id, a.assignment_id, a.assessor_id AS person_a, a.user_id AS person_b,
       a.share AS a_to_b, b.share AS b_to_a, least(a.share, b.share) >= 0.9 - 1e-9 AS mutual_high
FROM given a
JOIN given b ON b.course_id = a.course_id AND b.assignment_id = a.assignment_id
            AND b.assessor_id = a.user_id AND b.user_id = a.assessor_id
WHERE a.assessor_id < a.user_id
