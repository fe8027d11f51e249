"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that write
output also take ``output_dir``; if it is omitted, the output lasts only for the lifetime of the application.
"""
