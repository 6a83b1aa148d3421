"""Analyses of wealth, density, coverage and fatality across the three combined datasets."""
