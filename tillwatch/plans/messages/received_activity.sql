-- Activity messages with their envelope and decoded fields.
SELECT partition_id, msg_offset, broker_time, lacks_offset,
       doc ->> '$.event_id' AS event_id,
       doc ->> '$.user_id' AS user_id,
       doc ->> '$.session_id' AS session_id,
       doc ->> '$.event_type' AS event_type,
       doc ->> '$.device' AS device,
       doc ->> '$.location' AS location,
       event_time
FROM {parsed_messages}
WHERE topic = 'activity'
