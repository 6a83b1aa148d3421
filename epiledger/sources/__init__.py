"""Readers for downloads and datasets, and writers for stored tables and databases."""
