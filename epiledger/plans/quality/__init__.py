"""Data quality checks for primary keys, time series and the country names used as join keys."""
