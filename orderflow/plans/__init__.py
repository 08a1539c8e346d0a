"""Predefined jobs and reports over an archive folder, each a function of ``(spark, data_dir)``.

A plan that writes tables returns the stored data. Given a dedicated ``root`` folder, it writes them
there, and a second call refreshes or resumes them. Without one, and in every plan that replays the
archive as several runs, they are written to a new scratch folder under ``spark.checkpoint.dir``.
"""
