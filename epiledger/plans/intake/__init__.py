"""Inspection of raw downloads and datasets before loading."""
