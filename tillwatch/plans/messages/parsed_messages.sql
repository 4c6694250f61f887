-- Every message of the three topics with its JSON object, if it is one, and its event time.
WITH messages AS (
    SELECT 'order' AS topic, * FROM order_messages
    UNION ALL SELECT 'activity', * FROM activity_messages
    UNION ALL SELECT 'view', * FROM view_messages
), documents AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS any_json FROM messages
), objects AS (
    SELECT *, CASE WHEN json_type(any_json) = 'OBJECT' THEN any_json END AS doc FROM documents
), stamps AS (
    SELECT *,
           json_type(doc, '$.timestamp') AS stamp_type,
           regexp_extract(
               doc ->> '$.timestamp',
               '^(\d{4}-\d\d-\d\d(?:[T ][\d:.]+)?)(Z|([+-])(\d\d):?(\d\d))?$',
               ['local', 'zone', 'sign', 'hours', 'minutes']
           ) AS stamp
    FROM objects
)
SELECT topic, partition_id, msg_offset, broker_time, payload, doc,
       stamp_type = 'VARCHAR' AND stamp.zone = '' AS lacks_offset,
       CASE
           WHEN stamp_type IN ('BIGINT', 'UBIGINT')
               THEN make_timestamp(TRY_CAST(doc ->> '$.timestamp' AS BIGINT) * 1000000)
           WHEN stamp.sign = '' THEN TRY_CAST(stamp.local AS TIMESTAMP)
           ELSE TRY_CAST(stamp.local AS TIMESTAMP)
               - to_hours(TRY_CAST(stamp.sign || stamp.hours AS INTEGER))
               - to_minutes(TRY_CAST(stamp.sign || stamp.minutes AS INTEGER))
       END AS event_time
FROM stamps
