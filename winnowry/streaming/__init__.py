"""Structured Streaming jobs.

They use the same calling convention as the batch jobs. A job stores its tables and checkpoint under
``output``, so rerunning it with the same ``output`` resumes from the checkpoint.
"""
