-- uses: dim_seller, accepted_records
WITH landed AS (
    SELECT texts[1] AS seller_id, texts[3] AS seller_city, texts[4] AS seller_state
    FROM accepted_records
    WHERE tbl = 'sellers' AND texts[1] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY texts[1] ORDER BY landed_at DESC, file_path DESC, record_no DESC) = 1
)
SELECT * FROM dim_seller ANTI JOIN landed USING (seller_id)
UNION ALL
SELECT * FROM landed
