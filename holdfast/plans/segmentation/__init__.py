"""Behavioural segmentation: feature space, k-means model, cluster validation and segment profiles."""
