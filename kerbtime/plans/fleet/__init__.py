"""Fleet and traffic analytics derived from GPS vehicle positions."""
