"""MLlib models trained on the detection table."""
