"""Ready-made jobs: each takes ``(spark, data_root)`` and returns a DataFrame.

``data_root`` is a folder holding the shop tables as ``<name>.parquet``.
Jobs that publish tables write them under the session's work folder
(see :func:`emporia.session.work_dir`) and return the verdict or summary.
"""
