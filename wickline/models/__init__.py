"""Training, evaluation and persistence of price models."""
