"""Default parameters shared by several jobs."""

# One cluster for each season.
CLUSTERS = 4
# Points closer than this are neighbours, in the units of the unscaled features.
CUTOFF = 15.0
SEED = 42

# Embeddings have ten classes, and about 2% of all pairs are closer than this cutoff.
EMBEDDING_CLUSTERS = 10
EMBEDDING_CUTOFF = 1.22

# Train/test split date: models evaluated on later data are trained on readings before this day.
TRAINING_END = "2024-01-01"
