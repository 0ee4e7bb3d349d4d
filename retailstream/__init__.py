"""A streaming e-commerce data warehouse that turns app logs and CDC events into dashboard metrics."""
