SELECT comment_text, count(*) AS uses, (sum(count(*)) OVER ())::BIGINT AS total_comments
FROM (SELECT trim(regexp_replace(lower(comments), '[ \t\r\n]+', ' ', 'g'), ' ') AS comment_text
      FROM items)
WHERE comment_text <> '' GROUP BY comment_text QUALIFY 200 * uses >= total_comments
