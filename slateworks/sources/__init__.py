"""Readers and writers for the event log, the topic, CSV files, databases and result tables."""
