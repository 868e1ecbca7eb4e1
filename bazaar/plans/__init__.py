"""Composite jobs and report queries over a folder of landed tables."""
