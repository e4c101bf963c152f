"""Structured Streaming jobs over the play log and the change-request feed."""
