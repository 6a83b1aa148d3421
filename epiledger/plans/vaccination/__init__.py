"""Vaccination rollout analyses: resampled time series, coverage and vaccine allocation."""
