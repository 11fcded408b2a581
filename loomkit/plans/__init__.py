"""Pipelines over the raw tables of a data folder.

Each public query function takes ``(spark, data_dir)`` and returns a
DataFrame.  Jobs whose purpose is to produce a stored table write it (below
the shared folder of :func:`loomkit.session.output_dir`) and return the table
read back, so the result is exactly what a downstream job would read."""
