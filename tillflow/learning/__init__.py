"""Machine learning models trained on shop events, each scored on a time-based holdout set."""
