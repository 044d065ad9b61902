SELECT course_id, assignment_id, report, label,
       printf('course_id=%d/assignment_id=%d/report=%s', course_id, assignment_id, report)
           || if(first_row > 1, printf('-from-%010d', first_row), '') AS path,
       count(*) AS row_count
FROM (SELECT *, least(250000, ceil(1e7 / len(cells))::BIGINT) AS capacity,
             (row_no - 1) // capacity * capacity + 1 AS first_row
      FROM filed_records)
WHERE row_no > 0 AND report <> 'peer_review_given_score' GROUP BY ALL
