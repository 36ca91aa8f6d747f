"""Models trained on warehouse data: valuation, segmentation, resale propensity, land use and forecasting."""
