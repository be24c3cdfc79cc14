"""Order-event validation, deduplication, sales analytics and quality monitoring on Spark."""
