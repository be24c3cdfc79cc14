"""Query plans for revenue and order volume."""
