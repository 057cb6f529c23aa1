"""The jobs: functions of ``(spark, tables_dir, ...)`` returning DataFrames, grouped
by input (``traffic_jobs``, ``order_jobs``, ``word_jobs``, ``friend_jobs``,
``file_jobs``), with the SQL stating their expected results beside them
(``*_sql.py``)."""
