"""DataFrame-to-DataFrame jobs built from built-in Spark operators."""
