"""Named end-to-end jobs; each is a function of ``(spark, data_dir)``."""
