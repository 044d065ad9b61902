SELECT page_id, assessment_pos, rubric_id, assessor_id, artifact_id, score,
       count(*) AS counted_items, sum(points) AS item_sum, score - sum(points) AS difference
FROM items WHERE NOT superseded AND isfinite(points) AND isfinite(score)
GROUP BY page_id, assessment_pos, rubric_id, assessor_id, artifact_id, score
HAVING abs(difference) > 0.005
