WITH fields AS (
    SELECT topic, broker_time, field.key AS field_name, arg_max(field.type, field.id) AS found
    FROM {parsed_messages}, json_each(doc) AS field
    WHERE topic <> 'view'
    GROUP BY topic, partition_id, msg_offset, broker_time, field.key
)
SELECT topic, field_name,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       list_contains(if(
           topic = 'order',
           ['order_id', 'user_id', 'product_id', 'category', 'amount', 'payment_method',
            'timestamp'],
           ['event_id', 'user_id', 'session_id', 'event_type', 'device', 'location', 'timestamp']
       ), field_name) AS in_schema
FROM fields
GROUP BY ALL
