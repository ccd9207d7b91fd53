"""MLlib jobs: splits, preprocessing, clustering, regression, classification, forecasting."""
