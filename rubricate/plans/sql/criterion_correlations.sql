SELECT a.rubric_id, a.criterion_id AS criterion_a, b.criterion_id AS criterion_b,
       count(*) AS assessments,
       CASE WHEN least(var_pop(a.points), var_pop(b.points)) >= 1e-9
            THEN corr(a.points, b.points) END AS correlation
FROM criterion_values a JOIN criterion_values b USING (page_id, assessment_pos)
WHERE a.criterion_pos < b.criterion_pos GROUP BY ALL HAVING count(*) >= 5
