"""Data profiling for uploaded CSV files from any dataset."""
