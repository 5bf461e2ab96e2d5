"""Exploratory analysis jobs that compute the data for tables and charts without rendering them."""
