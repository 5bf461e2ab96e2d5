"""Clustering algorithms for `point` arrays, and cluster quality metrics."""
