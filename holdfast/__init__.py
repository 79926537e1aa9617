"""Revenue, churn, usage and support analytics for subscription businesses, built on PySpark."""

__version__ = "0.1.0"
