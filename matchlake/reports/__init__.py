"""Analytical reports built on the stored tables."""
