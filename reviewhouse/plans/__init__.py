"""Ready-made queries and jobs, each a function of ``(spark, data_dir)``."""
