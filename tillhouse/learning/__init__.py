"""Machine learning on sales data: segmentation, scoring, forecasting and recommendations."""
