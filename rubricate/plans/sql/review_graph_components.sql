WITH RECURSIVE
links AS (
    SELECT DISTINCT course_id, assignment_id, unnest([assessor_id, user_id]) AS person_id,
           unnest([user_id, assessor_id]) AS partner
    FROM peer_reviews
),
reached AS (
    SELECT course_id, assignment_id, person_id, person_id AS origin FROM links
    WHERE person_id IS NOT NULL GROUP BY ALL HAVING coalesce(min(partner) >= person_id, true)
    UNION
    SELECT course_id, assignment_id, partner, origin
    FROM reached JOIN links USING (course_id, assignment_id, person_id) WHERE partner > origin
)
SELECT *, count(*) OVER (PARTITION BY course_id, assignment_id, component_id) AS component_size
FROM (SELECT course_id, assignment_id, person_id, min(origin) AS component_id FROM reached
      GROUP BY ALL)
