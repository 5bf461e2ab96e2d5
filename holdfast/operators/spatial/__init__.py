"""Neighbour searches over `point` arrays. Only points in the same or adjacent tiles are compared."""
