WITH messages AS (
    SELECT topic, partition_id, msg_offset, coalesce(octet_length(payload), 0) AS size,
           msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
               AS advance
    FROM {parsed_messages}
)
SELECT topic, partition_id, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(advance - 1), 0)::BIGINT AS missing_offsets,
       coalesce(max(advance - 1), 0) AS longest_hole,
       sum(size)::BIGINT AS payload_bytes, count(*) FILTER (size = 0) AS empty_messages
FROM messages
GROUP BY topic, partition_id
