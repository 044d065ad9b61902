SELECT page_id, assessment_pos, item_pos, criterion_id, points FROM items
