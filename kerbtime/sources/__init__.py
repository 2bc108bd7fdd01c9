"""Readers for raw snapshots, timetable files, archives and stored tables."""
