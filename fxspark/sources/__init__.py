"""Readers and writers: the landed feed, the raw zone and the stored tables."""
