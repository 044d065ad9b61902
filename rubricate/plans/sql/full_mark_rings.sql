WITH favours AS (
    SELECT course_id, assessor_id AS giver, user_id AS taker, count(*) AS n FROM shares
    WHERE share >= 1 AND assessor_id <> user_id GROUP BY ALL
)
SELECT a.course_id, a.giver AS person_a, b.giver AS person_b, c.giver AS person_c,
       a.n + b.n + c.n AS ratings
FROM favours a
JOIN favours b ON b.course_id = a.course_id AND b.giver = a.taker
JOIN favours c ON c.course_id = a.course_id AND c.giver = b.taker AND c.taker = a.giver
WHERE a.giver < b.giver AND a.giver < c.giver
