"""Warehouse tables, defined as lazy DataFrame transformations.

Staging models rename raw columns and add keys, intermediate models join and aggregate them, and analytics
models form the star schema. ``holdfast.models.graph`` defines their dependencies; ``holdfast.plans`` writes them.
"""
