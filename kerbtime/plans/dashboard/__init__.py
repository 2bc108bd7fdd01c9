"""Metrics for the on-time performance (OTP) dashboard."""
