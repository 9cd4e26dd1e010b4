"""Data quality checks and audits for the event feed and the marts."""
