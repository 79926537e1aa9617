"""Structured Streaming jobs that update the live layer from incoming Parquet files.

No job uses a watermark, so late data is never dropped and results do not depend on arrival order, batch
size or restarts. By default a job processes the available data, stops, and returns its table; rerunning it
on the same warehouse resumes from the checkpoint. See ``Pace`` to run continuously.
"""
