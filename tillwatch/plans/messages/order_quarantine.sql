SELECT *
FROM (
    SELECT partition_id, msg_offset,
           CASE
               WHEN NOT is_object THEN 'not_an_object'
               WHEN event_time IS NULL THEN 'bad_timestamp'
               WHEN (order_id <> '' AND user_id <> '' AND product_id <> '') IS NOT TRUE
                   THEN 'missing_id'
               WHEN (amount BETWEEN 5 AND 500) IS NOT TRUE THEN 'bad_amount'
               WHEN (category IN ('Electronics', 'Clothing', 'Groceries', 'Books', 'Beauty'))
                   IS NOT TRUE THEN 'bad_category'
               WHEN (payment_method IN ('card', 'wallet', 'cod')) IS NOT TRUE
                   THEN 'bad_payment_method'
           END AS reason,
           octet_length(payload) AS payload_bytes
    FROM {received_orders}
)
WHERE reason IS NOT NULL
