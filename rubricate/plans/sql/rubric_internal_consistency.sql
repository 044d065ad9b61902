WITH whole AS (
    SELECT * FROM criterion_values
    QUALIFY count(*) OVER (PARTITION BY page_id, assessment_pos)
            = count(DISTINCT criterion_id) OVER (PARTITION BY rubric_id)
)
SELECT rubric_id, k AS criteria, n AS assessments,
       CASE WHEN of_totals >= 1e-9 THEN k / (k - 1) * (1 - summed / of_totals) END AS alpha
FROM (SELECT rubric_id, count(*) AS k, sum(spread) AS summed
      FROM (SELECT rubric_id, criterion_id, var_samp(points) AS spread FROM whole GROUP BY ALL)
      GROUP BY ALL)
JOIN (SELECT rubric_id, count(*) AS n, var_samp(total) AS of_totals
      FROM (SELECT rubric_id, page_id, assessment_pos, sum(points) AS total FROM whole GROUP BY ALL)
      GROUP BY ALL) USING (rubric_id)
WHERE k >= 2 AND n >= 5
