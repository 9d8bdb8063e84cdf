"""DataFrame-in, DataFrame-out operators of the classifier's data work."""
