"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Its companion
function takes ``(spark, data_dir, out_dir)``, processes all available data in the input tables, stops
and returns the result. Calling it again with the same ``out_dir`` resumes where it stopped.
"""
