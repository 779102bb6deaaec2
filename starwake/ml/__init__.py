"""Feature scalers, classifiers and the model registry."""
