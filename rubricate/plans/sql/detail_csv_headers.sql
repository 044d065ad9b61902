SELECT course_id, assignment_id, column_no, header, criterion_id FROM detail_columns
