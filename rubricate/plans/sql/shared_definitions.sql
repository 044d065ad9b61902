WITH
student_rows AS (
    SELECT * FROM course_users WHERE enrollment_type = 'student'
),
students AS (
    SELECT * FROM student_rows
    QUALIFY row_number() OVER (PARTITION BY course_id, id ORDER BY seq) = 1
),
criteria AS (
    SELECT course_id, rubric_id, c.id AS criterion_id, criterion_pos, c.description,
           c.points AS max_points
    FROM (SELECT course_id, id AS rubric_id, unnest(data) AS c,
                 generate_subscripts(data, 1) - 1 AS criterion_pos
          FROM rubrics)
),
assessments AS (
    SELECT page_id, assessment_pos, course_id, rubric_id, a.assessor_id, a.artifact_id,
           if(isnan(a.score), NULL, a.score) AS score, a.data AS items
    FROM (SELECT page_id, course_id, rubric_id, unnest(assessments) AS a,
                 generate_subscripts(assessments, 1) - 1 AS assessment_pos
          FROM assessment_pages)
),
items AS (
    SELECT * EXCLUDE (i), i.criterion_id, if(isnan(i.points), NULL, i.points) AS points, i.comments,
           i.points IS NULL AS invalid,
           item_pos < max(item_pos) OVER (PARTITION BY page_id, assessment_pos, i.criterion_id)
               AS superseded
    FROM (SELECT * EXCLUDE (items), unnest(items) AS i,
                 generate_subscripts(items, 1) - 1 AS item_pos
          FROM assessments)
),
criterion_values AS (
    SELECT * FROM items JOIN criteria USING (course_id, rubric_id, criterion_id)
    WHERE NOT superseded AND isfinite(points)
),
criterion_cells AS (
    SELECT a.page_id, a.assessment_pos, [c.id FOR c IN r.data] AS criterion_ids,
           coalesce(points, []) AS points, coalesce(comments, []) AS comments
    FROM assessments a
    JOIN rubrics r ON r.course_id = a.course_id AND r.id = a.rubric_id
    LEFT JOIN (
        SELECT page_id, assessment_pos, list(points ORDER BY criterion_pos) AS points,
               list(comments ORDER BY criterion_pos) AS comments
        FROM assessments
        JOIN criteria USING (course_id, rubric_id)
        LEFT JOIN (SELECT * FROM items WHERE NOT superseded)
            USING (page_id, assessment_pos, criterion_id)
        GROUP BY ALL
    ) USING (page_id, assessment_pos)
),
thread_comments AS (
    SELECT submission_id, comment_pos, course_id, assignment_id, user_id, c.author_id,
           c.author_name, c.comment AS comment_text
    FROM (SELECT id AS submission_id, course_id, assignment_id, user_id,
                 unnest(submission_comments) AS c,
                 generate_subscripts(submission_comments, 1) - 1 AS comment_pos
          FROM submissions)
),
comment_lists AS (
    SELECT submission_id, course_id, assignment_id, user_id, author_id,
           list(comment_text ORDER BY comment_pos) AS comments
    FROM thread_comments WHERE author_id IS NOT NULL GROUP BY ALL
),
catalogue AS (
    SELECT a.course_id, a.id AS assignment_id, c.name AS course_name, a.name AS assignment_name,
           a.rubric_settings.id AS rubric_id,
           coalesce(c.name, 'None') || '/2025-01-15 09 30 00 ' || coalesce(a.name, 'None') AS label
    FROM assignments a LEFT JOIN courses c ON c.id = a.course_id
),
deadlines AS (
    SELECT course_id, id AS assignment_id, due_at FROM assignments WHERE due_at IS NOT NULL
),
assignment_rubrics AS (
    SELECT a.course_id, a.id AS assignment_id, r.id AS rubric_id,
           if(isnan(r.points_possible), NULL, r.points_possible) AS points_possible,
           EXISTS (FROM assessments s WHERE s.course_id = r.course_id AND s.rubric_id = r.id)
               AS has_assessments
    FROM assignments a JOIN rubrics r ON r.course_id = a.course_id AND r.id = a.rubric_settings.id
),
faults AS (
    SELECT course_id, assignment_id, unnest([name FOR name IN [
        CASE WHEN course_id NOT IN (SELECT id FROM courses) THEN 'unknown_course' END,
        CASE WHEN NOT known THEN 'unknown_assignment' END,
        CASE WHEN NOT reviewed THEN 'no_reviews' END,
        CASE WHEN course_id NOT IN (SELECT course_id FROM students) THEN 'no_students' END,
        CASE WHEN rubric_id IS NOT NULL AND listed IS NULL THEN 'no_assessments_field' END
    ] IF name IS NOT NULL]) AS fault
    FROM (SELECT course_id, assignment_id, bool_or(known) AS known, bool_or(NOT known) AS reviewed
          FROM (SELECT course_id, id AS assignment_id, true AS known FROM assignments
                UNION SELECT course_id, assignment_id, false FROM peer_reviews)
          GROUP BY ALL)
    LEFT JOIN assignment_rubrics USING (course_id, assignment_id)
    LEFT JOIN (SELECT DISTINCT course_id, rubric_id, true AS listed FROM assessment_pages
               WHERE assessments IS NOT NULL) USING (course_id, rubric_id)
),
slots AS (
    SELECT *, CASE WHEN page_id IS NULL THEN 0
                   ELSE row_number() OVER (PARTITION BY seq ORDER BY page_id, assessment_pos)
              END AS match_no
    FROM peer_reviews
    LEFT JOIN assignment_rubrics USING (course_id, assignment_id)
    LEFT JOIN (SELECT *, artifact_id AS asset_id FROM assessments)
        USING (course_id, rubric_id, assessor_id, asset_id)
),
matches AS (
    SELECT * FROM slots WHERE match_no > 0
),
ratings AS (
    SELECT * FROM matches
    QUALIFY isfinite(score) AND row_number() OVER (
        PARTITION BY assessor_id, asset_id ORDER BY seq DESC, match_no DESC) = 1
),
shares AS (
    SELECT *, score / points_possible AS share FROM ratings
    WHERE isfinite(points_possible) AND points_possible > 0
),
graded AS (
    SELECT s.id AS asset_id, s.course_id, assignment_id, user_id, score, points_possible
    FROM submissions s JOIN assignments a ON a.course_id = s.course_id AND a.id = s.assignment_id
    WHERE workflow_state = 'graded' AND isfinite(score) AND isfinite(points_possible)
      AND points_possible > 0
),
student_slots AS (
    SELECT *, row_number() OVER (PARTITION BY course_id, assignment_id, user_id
                                 ORDER BY seq, match_no) AS slot_no
    FROM slots s SEMI JOIN students u ON u.course_id = s.course_id AND u.id = s.user_id
    WHERE has_assessments
),
workload AS (
    SELECT course_id, assignment_id, assessor_id AS user_id, count(*) AS num_assigned,
           count(*) FILTER (workflow_state = 'completed') AS num_completed
    FROM peer_reviews WHERE assessor_id IS NOT NULL GROUP BY course_id, assignment_id, assessor_id
),
detail AS (
    SELECT s.*, s.workflow_state AS state, s.score AS total_score,
           CASE WHEN giver.id IS NULL THEN 'User Not Found' ELSE giver.name END AS assessor,
           CASE WHEN taker.id IS NULL THEN 'User Not Found' ELSE taker.name END AS assessee,
           c.points AS criterion_points, c.comments AS criterion_comments,
           l.comments AS submission_comments
    FROM slots s
    LEFT JOIN students giver ON giver.course_id = s.course_id AND giver.id = s.assessor_id
    LEFT JOIN students taker ON taker.course_id = s.course_id AND taker.id = s.user_id
    LEFT JOIN criterion_cells c ON c.page_id = s.page_id AND c.assessment_pos = s.assessment_pos
    LEFT JOIN comment_lists l
        ON l.course_id = s.course_id AND l.assignment_id = s.assignment_id
       AND l.submission_id = s.asset_id AND l.user_id = s.user_id AND l.author_id = s.assessor_id
),
overview AS (
    SELECT course_id, assignment_id, roster_seq, user_id, name,
           coalesce(num_assigned, 0) AS num_assigned, coalesce(num_completed, 0) AS num_completed,
           coalesce(scores, []) AS received_scores
    FROM (SELECT course_id, seq AS roster_seq, id AS user_id, name FROM student_rows)
    JOIN catalogue USING (course_id)
    LEFT JOIN workload USING (course_id, assignment_id, user_id)
    LEFT JOIN (SELECT course_id, assignment_id, user_id,
                      list(score ORDER BY seq, match_no) AS scores
               FROM slots WHERE has_assessments GROUP BY ALL)
        USING (course_id, assignment_id, user_id)
),
given_scores AS (
    SELECT id AS submission_id, course_id, assignment_id,
           row_number() OVER (PARTITION BY course_id, assignment_id ORDER BY seq, id) AS row_no,
           user_id, submitter.name, if(isnan(score), NULL, score) AS score,
           workflow_state AS grading_workflow_state
    FROM submissions
),
criterion_headers AS (
    SELECT course_id, rubric_id, criterion_id, criterion_pos,
           CASE WHEN criterion_pos IS NULL THEN criterion_id
                ELSE coalesce(description, 'None') || ' ('
                     || coalesce(if(isnan(max_points), NULL, max_points)::VARCHAR, 'None') || ')'
           END AS points_header,
           CASE WHEN criterion_pos IS NULL THEN criterion_id ELSE coalesce(description, 'None') END
               || ' comment' AS comment_header
    FROM criteria
    FULL JOIN (SELECT DISTINCT course_id, rubric_id, criterion_id FROM items)
        USING (course_id, rubric_id, criterion_id)
),
column_cells AS (
    SELECT page_id, assessment_pos, [c.id FOR c IN cells] AS criterion_ids,
           [c.points FOR c IN cells] AS points, [c.comments FOR c IN cells] AS comments
    FROM (SELECT page_id, assessment_pos,
                 coalesce(list({'id': criterion_id, 'points': points, 'comments': comments}
                               ORDER BY criterion_pos NULLS LAST, criterion_id)
                          FILTER (criterion_id IS NOT NULL), []) AS cells
          FROM assessments
          LEFT JOIN criterion_headers USING (course_id, rubric_id)
          LEFT JOIN (SELECT * FROM items WHERE NOT superseded)
              USING (page_id, assessment_pos, criterion_id)
          GROUP BY page_id, assessment_pos)
),
busiest_course AS (
    SELECT course_id FROM peer_reviews GROUP BY course_id ORDER BY count(*) DESC, course_id LIMIT 1
),
busiest_choices AS (
    SELECT course_id, NULL AS assignment_id FROM busiest_course
    UNION ALL
    (SELECT course_id, assignment_id FROM peer_reviews ANTI JOIN busiest_course USING (course_id)
     GROUP BY course_id, assignment_id ORDER BY count(*) DESC, course_id, assignment_id LIMIT 1)
),
detail_columns AS (
    SELECT *, row_number() OVER (PARTITION BY course_id, assignment_id
                                 ORDER BY section, place NULLS LAST, criterion_id) AS column_no
    FROM (
        SELECT course_id, assignment_id, unnest([1, 2, 3, 4, 5, 9]) AS section, NULL AS place,
               unnest(['user_id', 'assessor_id', 'State', 'Assessor', 'Assessee',
                       'Submission Comments']) AS header, NULL AS criterion_id
        FROM (SELECT DISTINCT course_id, assignment_id FROM peer_reviews)
        UNION ALL
        SELECT course_id, assignment_id, 6, NULL,
               'Total Score (' || coalesce(points_possible::VARCHAR, 'None') || ')', NULL
        FROM assignment_rubrics WHERE has_assessments
        UNION ALL
        SELECT course_id, assignment_id, unnest([7, 8]), criterion_pos,
               unnest([points_header, comment_header]), criterion_id
        FROM assignment_rubrics JOIN criterion_headers USING (course_id, rubric_id)
        WHERE has_assessments
    ) SEMI JOIN peer_reviews USING (course_id, assignment_id)
),
detail_csv AS (
    SELECT course_id, assignment_id, 0 AS row_no, list(header ORDER BY column_no) AS cells
    FROM detail_columns GROUP BY ALL
    UNION ALL
    SELECT course_id, assignment_id,
           row_number() OVER (PARTITION BY course_id, assignment_id ORDER BY seq, match_no),
           list(coalesce([user_id::VARCHAR, assessor_id::VARCHAR, state, assessor, assessee,
                          total_score::VARCHAR, points::VARCHAR, comments,
                          to_json(submission_comments)::VARCHAR][section], '') ORDER BY column_no)
    FROM detail
    JOIN detail_columns USING (course_id, assignment_id)
    LEFT JOIN (SELECT page_id, assessment_pos, criterion_id, points, comments FROM items
               WHERE NOT superseded) USING (page_id, assessment_pos, criterion_id)
    GROUP BY course_id, assignment_id, seq, match_no
),
overview_csv AS (
    WITH sized AS (
        SELECT *, max(len(received_scores)) OVER (PARTITION BY assignment_id) AS width FROM overview
    )
    SELECT DISTINCT course_id, assignment_id, 0 AS row_no,
           ['user_id', 'Name', 'Num Assigned Peer Reviews', 'Num Completed Peer Reviews']
               || ['Review: ' || n FOR n IN range(1, width + 1)] AS cells
    FROM sized
    UNION ALL
    SELECT course_id, assignment_id,
           row_number() OVER (PARTITION BY assignment_id ORDER BY roster_seq),
           [user_id::VARCHAR, coalesce(name, ''), num_assigned::VARCHAR, num_completed::VARCHAR]
               || [coalesce(received_scores[n]::VARCHAR, '') FOR n IN range(1, width + 1)]
    FROM sized
),
given_score_csv AS (
    SELECT course_id, assignment_id, 0 AS row_no,
           ['user_id', 'Name', 'Score', 'GradingWorkflowState'] AS cells
    FROM (SELECT course_id, assignment_id FROM submissions
          UNION SELECT course_id, assignment_id FROM catalogue)
    UNION ALL
    SELECT course_id, assignment_id, row_no,
           [coalesce(cell, '')
            FOR cell IN [user_id::VARCHAR, name, score::VARCHAR, grading_workflow_state]]
    FROM given_scores
),
filed_records AS (
    SELECT course_id, assignment_id, report, label, row_no, cells
    FROM (SELECT *, 'peer_review_assessments' AS report FROM detail_csv
          UNION ALL SELECT *, 'peer_review_overview' FROM overview_csv
          UNION ALL SELECT *, 'peer_review_given_score' FROM given_score_csv)
    JOIN catalogue USING (course_id, assignment_id)
    ANTI JOIN faults USING (course_id, assignment_id)
),
task_events AS (
    SELECT DISTINCT * FROM review_events WHERE assessor_id IS NOT NULL
),
latest_events AS (
    SELECT * FROM task_events
    QUALIFY row_number() OVER (PARTITION BY course_id, assignment_id, assessor_id, asset_id
                               ORDER BY event_time DESC, event_id DESC) = 1
),
fetches AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) =
                   CASE WHEN endpoint IN ('course', 'assignment', 'rubric') THEN 'OBJECT'
                        ELSE 'ARRAY' END
              ELSE false END AS usable
    FROM api_pages
),
responses AS MATERIALIZED (
    SELECT * FROM fetches WHERE usable
    QUALIFY row_number() OVER (PARTITION BY endpoint, course_id, assignment_id, rubric_id, page_no
                               ORDER BY fetch_id DESC) = 1
),
listings AS (
    SELECT *, len(missing_pages) = 0 AS complete
    FROM (SELECT * EXCLUDE (held),
                 [n FOR n IN range(1, last_page + 1) IF n NOT IN coalesce(held, [])]
                     AS missing_pages
          FROM (SELECT endpoint, course_id, assignment_id, rubric_id, count(*) AS fetches,
                       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
                       count(*) FILTER (status = 200 AND NOT usable) AS malformed,
                       max(page_no)::BIGINT AS last_page, list(page_no) FILTER (usable) AS held
                FROM fetches GROUP BY ALL))
),
listed_records AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, course_id, assignment_id
                                 ORDER BY page_no, place) AS row_no
    FROM (SELECT endpoint, course_id, assignment_id, page_no, unnest(body -> '$[*]') AS record,
                 generate_subscripts(body -> '$[*]', 1) AS place
          FROM responses)
)
