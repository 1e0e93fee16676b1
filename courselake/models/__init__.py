"""Machine learning models. Training and scoring both run on the executors, over the full dataset."""
