"""Machine learning models trained on a loaded dump."""
