"""Model training and inference: topic classification, clustering, title similarity, suggestions and forecasting."""
