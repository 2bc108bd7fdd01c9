"""On-time performance (OTP) breakdowns by stop, time and definition, plus trends and estimates."""
