SELECT tbl, string_split(names, ' ') AS names, string_split(kinds, ' ') AS kinds
FROM (VALUES
    ('orders',
     'order_id customer_id order_status order_purchase_timestamp order_approved_at '
     || 'order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date',
     'text text text time time time time time'),
    ('order_items',
     'order_id order_item_id product_id seller_id shipping_limit_date price freight_value',
     'text long text text time double double'),
    ('customers',
     'customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state',
     'text text text text text'),
    ('sellers',
     'seller_id seller_zip_code_prefix seller_city seller_state',
     'text text text text'),
    ('products',
     'product_id product_category_name product_weight_g product_length_cm product_height_cm '
     || 'product_width_cm',
     'text text double double double double'),
    ('order_reviews',
     'review_id order_id review_score review_comment_title review_comment_message '
     || 'review_creation_date',
     'text text int text text time')
) AS declared(tbl, names, kinds)
