SELECT *
FROM (
    SELECT partition_id, msg_offset,
           concat_ws(
               ',',
               if(event_id <> '', NULL, 'event_id'),
               if(user_id <> '', NULL, 'user_id'),
               if(session_id <> '', NULL, 'session_id'),
               if(event_type IN ('login', 'search', 'add_to_cart', 'checkout', 'logout'),
                  NULL, 'event_type'),
               if(device IN ('mobile', 'desktop', 'tablet'), NULL, 'device'),
               if(location <> '', NULL, 'location'),
               if(event_time IS NOT NULL, NULL, 'timestamp')
           ) AS failed_fields
    FROM {activity_decoded}
)
WHERE failed_fields <> ''
