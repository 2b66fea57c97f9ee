"""Structured Streaming jobs. Each can be stopped at any time and resumes without data loss or duplicates."""
