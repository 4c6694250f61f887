SELECT * EXCLUDE (broker_time, lacks_offset) FROM {received_activity}
