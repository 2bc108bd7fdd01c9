"""Timetable analyses: scheduled service, integrity checks and changes between editions."""
