SELECT course_id, row_no, (record ->> 'id')::BIGINT AS user_id, record ->> 'name' AS name,
       record ->> 'short_name' AS short_name, record ->> 'sortable_name' AS sortable_name,
       record ->> 'login_id' AS login_id, record ->> 'sis_user_id' AS sis_user_id,
       record ->> 'created_at' AS created_at
FROM listed_records WHERE endpoint = 'users'
