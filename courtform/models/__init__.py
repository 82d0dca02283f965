"""Training, publishing, evaluating and applying the forecast models."""
