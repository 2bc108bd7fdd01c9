"""Stop-to-stop operational performance and passenger experience metrics."""
