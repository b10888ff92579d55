"""The mailing jobs and one ``(spark, base_dir)`` job per report."""
