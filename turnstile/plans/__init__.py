"""Ready-to-run jobs of ``(spark, folder)``: read the club tables, run with defaults, write results."""
