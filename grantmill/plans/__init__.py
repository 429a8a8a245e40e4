"""Jobs that build, validate and write the pipeline stages between the extracts and the model tables.

A job is a function of ``(spark, source_dir)`` that returns a DataFrame. Jobs that write tables also take
``output_dir``, ``agency`` and ``strict``; see ``grantmill.plans.run.RunOptions``.
"""
