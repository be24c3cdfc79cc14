"""Command-line interface for streaming jobs, table maintenance and predefined plans."""
