WITH
users AS (
    SELECT course_id, row_no, (record ->> 'id')::BIGINT AS id, record ->> 'name' AS name
    FROM listed_records WHERE endpoint = 'users'
),
named AS (
    SELECT course_id, id FROM users GROUP BY ALL
    HAVING arg_min_null(name, row_no) IS DISTINCT FROM 'User Not Found'
),
reviews AS (
    SELECT course_id, assignment_id, (record ->> 'user_id')::BIGINT AS user_id,
           (record ->> 'assessor_id')::BIGINT AS assessor_id,
           (record ->> 'asset_id')::BIGINT AS asset_id, record ->> 'workflow_state' AS state
    FROM listed_records WHERE endpoint = 'peer_reviews'
),
scores AS (
    SELECT course_id, rubric_id, (a ->> 'assessor_id')::BIGINT AS assessor_id,
           (a ->> 'artifact_id')::BIGINT AS asset_id,
           nullif((a ->> 'score')::DOUBLE, 'NaN'::DOUBLE) AS score
    FROM (SELECT course_id, rubric_id, unnest(body -> '$.assessments[*]') AS a
          FROM responses WHERE endpoint = 'rubric')
),
asked AS (
    SELECT * FROM (SELECT DISTINCT course_id, assignment_id FROM api_pages
                   WHERE endpoint = 'assignment')
    LEFT JOIN (SELECT course_id, assignment_id, true AS known,
                      (body ->> '$.rubric_settings.id')::BIGINT AS rubric_id
               FROM responses WHERE endpoint = 'assignment') USING (course_id, assignment_id)
),
outcomes AS (
    SELECT *, CASE
        WHEN course_id NOT IN (SELECT course_id FROM responses WHERE endpoint = 'course')
            THEN 'unknown_course'
        WHEN known IS NULL THEN 'unknown_assignment'
        WHEN (SELECT count(*) FROM listings l WHERE complete AND l.course_id = a.course_id
              AND (endpoint = 'users'
                   OR endpoint = 'peer_reviews' AND l.assignment_id = a.assignment_id)) < 2
            THEN 'fetch_failed'
        WHEN NOT EXISTS (FROM reviews r WHERE r.course_id = a.course_id
                         AND r.assignment_id = a.assignment_id) THEN 'no_reviews'
        WHEN course_id NOT IN (SELECT course_id FROM users) THEN 'no_students'
        WHEN EXISTS (FROM responses r WHERE r.course_id = a.course_id AND r.rubric_id = a.rubric_id
                     AND json_type(body, '$.assessments') IS DISTINCT FROM 'ARRAY')
            THEN 'no_assessments_field'
        ELSE 'written' END AS outcome
    FROM asked a
),
written AS (
    SELECT course_id, assignment_id, rubric_id FROM outcomes WHERE outcome = 'written'
),
details AS (
    SELECT r.course_id, assignment_id, count(*) AS detail_rows, count(score) AS scored_rows,
           coalesce(sum(score), 0) AS score_sum,
           2 * count(*) - count(giver.id) - count(taker.id) AS names_not_found
    FROM (SELECT * FROM written JOIN reviews USING (course_id, assignment_id)
          LEFT JOIN scores USING (course_id, rubric_id, assessor_id, asset_id)) r
    LEFT JOIN named giver ON giver.course_id = r.course_id AND giver.id = r.assessor_id
    LEFT JOIN named taker ON taker.course_id = r.course_id AND taker.id = r.user_id
    GROUP BY ALL
),
overviews AS (
    SELECT course_id, assignment_id, count(DISTINCT row_no) AS overview_rows,
           count(*) FILTER (state = 'completed') AS completed_sum
    FROM written
    JOIN (SELECT course_id, row_no, id AS assessor_id FROM users) USING (course_id)
    LEFT JOIN reviews USING (course_id, assignment_id, assessor_id)
    GROUP BY ALL
)
SELECT * FROM (SELECT course_id, assignment_id, outcome FROM outcomes)
LEFT JOIN details USING (course_id, assignment_id)
LEFT JOIN overviews USING (course_id, assignment_id)
