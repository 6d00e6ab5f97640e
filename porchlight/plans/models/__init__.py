"""Models trained on the dataset's tables. Classifiers predict null when there is no training data."""
