"""Event sources: archive tables, Kafka topics and file-backed topics."""
