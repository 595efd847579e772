"""Models trained on the star schema: segmentation, forecasts, sales volumes and recommendations."""
