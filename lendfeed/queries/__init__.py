"""Entry points for all jobs and reports. Each takes ``(spark, sf_dir)``, runs on that dataset and returns the result.

``sf_dir`` is a directory as described in ``lendfeed.sources.dataset``. It is never modified: jobs run in a ``Sandbox``.
The ``*_sql`` modules reimplement queries in DuckDB SQL to validate their results independently.
"""
