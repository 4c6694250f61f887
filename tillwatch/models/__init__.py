"""Models that are trained on the archive, saved, and used to score users and sessions."""
