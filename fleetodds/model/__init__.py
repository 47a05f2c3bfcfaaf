"""Feature preparation, training, scoring and persistence for the claim model."""
