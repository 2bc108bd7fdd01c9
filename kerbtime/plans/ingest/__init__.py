"""Ingestion of raw snapshots and timetable files, with diagnostics for failed loads."""
