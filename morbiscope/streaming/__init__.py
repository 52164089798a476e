"""Structured Streaming jobs that incrementally update tables as diagnoses, visits and corrections arrive."""
