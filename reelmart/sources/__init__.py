"""Readers and writers for landed CSV files, databases, exports and stored tables."""
