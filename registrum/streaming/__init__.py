"""Structured Streaming jobs.

Each ``build_*_writer`` function returns a configured writer; set a trigger on it and pass it to
``running.start``. Jobs that take ``(spark, data_dir)`` process all available data and then stop.
When rerun with the same ``output_dir``, they resume from their checkpoint.
"""
