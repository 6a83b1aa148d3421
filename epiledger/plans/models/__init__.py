"""Models for peer search, clustering, regression, forecasting and effect estimation."""
