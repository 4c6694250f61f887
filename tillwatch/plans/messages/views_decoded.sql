SELECT partition_id, msg_offset,
       doc ->> '$.view_id' AS view_id,
       doc ->> '$.user_id' AS user_id,
       doc ->> '$.product_id' AS product_id,
       doc ->> '$.category' AS category,
       doc ->> '$.device' AS device,
       doc ->> '$.referrer' AS referrer,
       event_time
FROM {parsed_messages}
WHERE topic = 'view'
