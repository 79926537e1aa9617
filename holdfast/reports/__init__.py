"""Read-only business reports computed from the raw tables.

All reports compare strings exactly and treat a null category as a separate group.
"""
