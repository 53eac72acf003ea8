"""Readers, stores and loaders for the clickstream tables."""
