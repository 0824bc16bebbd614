"""Structured Streaming jobs.

Each job takes ``(spark, source, target, checkpoint, pace)`` and returns the running query. A job restarted with
the same checkpoint resumes where it stopped, and a batch that Spark delivers twice is applied only once.
"""
