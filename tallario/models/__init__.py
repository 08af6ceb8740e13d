"""Feature encoding, oversampling, classifiers and model selection for imbalanced binary classification."""
