"""Sources and sinks: the landing area, ZIP archives, the registry's record format, CSV and Parquet."""
