"""Table specs, raw dump readers and writers, Parquet publishing and catalog tables."""
