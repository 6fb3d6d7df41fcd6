-- uses: accepted_records
SELECT texts[1] AS review_id,
       texts[2] AS order_id,
       texts[3]::INTEGER AS review_score,
       texts[4] AS review_comment_title,
       texts[5] AS review_comment_message,
       texts[6]::TIMESTAMP AS review_creation_date
FROM accepted_records
WHERE tbl = 'order_reviews'
