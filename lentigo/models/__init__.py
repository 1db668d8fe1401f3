"""Training, storage and inference for the image classifiers and gradient-boosted trees."""
