"""Data quality tests for the models, and audits that identify failing rows."""
