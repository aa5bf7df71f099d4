"""Machine learning models trained on Spark to detect patterns that rule-based checks miss."""
