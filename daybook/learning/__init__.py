"""Payment models: risk scoring, segmentation, forecasting and outlier detection."""
