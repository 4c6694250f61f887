"""Output sinks: Parquet and database tables that tolerate micro-batch replays."""
