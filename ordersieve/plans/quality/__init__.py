"""Query plans for data quality metrics."""
