SELECT course_id, id AS rubric_id,
       'Total Score (' || if(NOT isnan(points_possible), points_possible::VARCHAR, 'None') || ')'
           AS header
FROM rubrics
