"""Build the daily on-time performance (OTP) mart from flattened feeds and maintain its tables."""
