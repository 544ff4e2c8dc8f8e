"""Structured Streaming jobs. Each resumes from its checkpoint without writing duplicate rows."""
