"""MLlib models trained on order history, each reporting its own evaluation metrics."""
