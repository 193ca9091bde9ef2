"""Models trained on warehouse data: segmentation, recommendations, demand forecasting and repeat purchases."""
