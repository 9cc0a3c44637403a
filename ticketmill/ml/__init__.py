"""Feature preparation, classifiers and their evaluation."""
