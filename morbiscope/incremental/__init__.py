"""Incremental score updates from diagnosis, patient and link changes, without rereading the source tables."""
