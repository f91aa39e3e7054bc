"""Model settings, training, named storage, scoring and evaluation."""
