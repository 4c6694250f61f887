-- Order messages with their envelope and decoded fields.
SELECT partition_id, msg_offset, broker_time, payload, doc IS NOT NULL AS is_object,
       doc ->> '$.order_id' AS order_id,
       doc ->> '$.user_id' AS user_id,
       doc ->> '$.product_id' AS product_id,
       doc ->> '$.category' AS category,
       CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.amount' AS DOUBLE) END AS amount,
       doc ->> '$.payment_method' AS payment_method,
       event_time
FROM {parsed_messages}
WHERE topic = 'order'
