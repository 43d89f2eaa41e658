"""Model training, persistence, inference and explanation."""
