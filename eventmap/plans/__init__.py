"""Ready-made jobs.  Each takes a SparkSession plus the paths it works on and
returns a DataFrame of its result (lazily readable from the folders it
wrote)."""
