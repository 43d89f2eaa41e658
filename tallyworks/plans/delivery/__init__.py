"""Feature engineering for predicting late delivery of marketplace orders."""
