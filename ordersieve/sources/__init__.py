"""Data sources and sinks: topics, input tables, output tables and temporary storage."""
