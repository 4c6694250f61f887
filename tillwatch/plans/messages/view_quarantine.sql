SELECT *
FROM (
    SELECT partition_id, msg_offset,
           concat_ws(
               ',',
               if(view_id <> '', NULL, 'view_id'),
               if(user_id <> '', NULL, 'user_id'),
               if(product_id <> '', NULL, 'product_id'),
               if(category IN ('Electronics', 'Clothing', 'Groceries', 'Books', 'Beauty'),
                  NULL, 'category'),
               if(device IN ('mobile', 'desktop', 'tablet'), NULL, 'device'),
               if(event_time IS NOT NULL, NULL, 'timestamp')
           ) AS failed_fields
    FROM {views_decoded}
)
WHERE failed_fields <> ''
