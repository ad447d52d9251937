"""Streaming jobs with idempotent micro-batch sinks and versioned limiter state."""
