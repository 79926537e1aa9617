"""Readers for raw tables and CSV deliveries, and storage for derived tables."""
