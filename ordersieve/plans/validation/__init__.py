"""Query plans for order validation and quarantine maintenance."""
