SELECT * EXCLUDE (broker_time, payload, is_object) FROM {received_orders}
