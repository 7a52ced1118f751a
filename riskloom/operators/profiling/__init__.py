"""Data quality and distribution reports. The number of scans is independent of the column count."""
