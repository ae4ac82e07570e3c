"""Training, evaluating, saving and applying flow classifiers."""
