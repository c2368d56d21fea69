"""Training, storing, evaluating and searching factor models."""
