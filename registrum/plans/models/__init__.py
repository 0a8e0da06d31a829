"""Machine learning jobs on the register. Each returns predictions with held-out ground truth."""
