"""Maintenance jobs between full runs: incremental loads, corrections, drift monitoring and point-in-time features."""
