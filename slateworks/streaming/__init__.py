"""Structured Streaming jobs. Each keeps its result in a stored table and resumes from its own progress folder."""
