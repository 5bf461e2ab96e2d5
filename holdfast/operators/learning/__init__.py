"""Supervised learning: class balancing, gradient-boosted trees, model evaluation and explainability."""
