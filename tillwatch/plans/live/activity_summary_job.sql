SELECT * FROM {activity_summary}
