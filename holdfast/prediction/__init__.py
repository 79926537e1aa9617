"""Churn prediction, support load prediction and account segmentation using MLlib and features built in Spark."""
