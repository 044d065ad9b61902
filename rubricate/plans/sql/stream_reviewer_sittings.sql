WITH marked AS (
    SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER (
                  PARTITION BY course_id, assessor_id ORDER BY event_time)) > 1800000000, true)
              AS begins
    FROM task_events WHERE workflow_state = 'completed'
)
SELECT course_id, assessor_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS completions,
       count(*) >= 3 AND epoch_us(max(event_time)) - epoch_us(min(event_time))
                         < 60000000 * (count(*) - 1) AS rushed
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY course_id, assessor_id ORDER BY event_time)
                AS sitting
      FROM marked)
GROUP BY course_id, assessor_id, sitting
