"""Feed data quality: validation checks, their underlying rows, and collection audits."""
