"""Structured Streaming jobs. Each resumes from its checkpoint with no lost or duplicate rows."""
