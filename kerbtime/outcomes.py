"""Status values that jobs report for a month, file or model."""

LOADED = "loaded"
PASSED = "passed"
SKIPPED = "skipped"
FAILED = "failed"
