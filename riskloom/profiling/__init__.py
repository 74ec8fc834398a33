"""Data profiling reports. The number of table scans does not grow with the number of columns."""
