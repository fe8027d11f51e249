"""Streaming jobs.

Each job processes its input tables' files as they arrive, stores its results and checkpoint under
``output_dir``, and returns the stored result once it has caught up. When rerun with the same
``output_dir``, it resumes from the checkpoint without losing or duplicating rows.
"""
