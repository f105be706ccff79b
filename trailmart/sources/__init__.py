"""Readers for event exports and table storage, on any file system that Spark supports."""
