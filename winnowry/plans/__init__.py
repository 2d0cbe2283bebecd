"""Batch jobs.

Every job is called as ``job(spark, source, ...)`` and returns a DataFrame. ``source`` is the directory
containing the job's input tables, or the path of the table itself if the job reads only one. Jobs that
write data take an ``output`` path, which defaults to the application's scratch space.
"""
