"""Long-running Structured Streaming jobs that can resume after a shutdown or failure."""
