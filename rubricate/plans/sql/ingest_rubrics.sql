WITH
filled_in AS (
    SELECT fetch_id, course_id, rubric_id, unnest(body -> '$.assessments[*]') AS a,
           generate_subscripts(body -> '$.assessments[*]', 1) - 1 AS assessment_pos
    FROM responses WHERE endpoint = 'rubric'
),
listed AS (
    SELECT fetch_id, assessment_pos, unnest(a -> '$.data[*]') AS i,
           generate_subscripts(a -> '$.data[*]', 1) - 1 AS item_pos
    FROM filled_in
),
typed AS (
    SELECT *, coalesce(json_type(i, 'points'), '') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS bad
    FROM listed
)
SELECT course_id, rubric_id, assessment_pos, coalesce(item_pos, -1) AS item_pos,
       (a ->> 'assessor_id')::BIGINT AS assessor_id, (a ->> 'artifact_id')::BIGINT AS artifact_id,
       nullif((a ->> 'score')::DOUBLE, 'NaN'::DOUBLE) AS score,
       i ->> 'criterion_id' AS criterion_id,
       CASE WHEN NOT bad THEN nullif((i ->> 'points')::DOUBLE, 'NaN'::DOUBLE) END AS points,
       i ->> 'comments' AS comments, coalesce(bad, false) AS invalid
FROM filled_in LEFT JOIN typed USING (fetch_id, assessment_pos)
