"""Storage for checkpoints, job outputs and incrementally maintained tables."""
