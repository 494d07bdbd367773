"""Landing tables, line parsers for each feed, and text and Parquet sinks."""
