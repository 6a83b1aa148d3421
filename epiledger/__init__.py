"""Load, validate and analyse weekly case counts, country attributes and vaccinations on Spark."""

__version__ = "0.1.0"
