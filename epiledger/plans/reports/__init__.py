"""The cases view and the reports built on it."""
