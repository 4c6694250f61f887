"""Structured Streaming jobs. Each function defines a job; ``StreamJob.run`` runs it."""
