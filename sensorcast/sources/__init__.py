"""Readers of landed raw data and writers of the stored tables."""
