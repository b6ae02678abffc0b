"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes ``(spark, data_dir, output_dir=None, interval=None)``. By default it processes all new files,
stops, and returns its table; rerunning it with the same ``output_dir`` resumes from the checkpoint. With a
trigger ``interval`` such as ``"1 minute"`` it keeps running instead.

Watermarks are not used because studies and reports can arrive months late and must still be counted.
"""
