"""Chat assistant pipeline: message moderation and hosted model requests and responses."""
