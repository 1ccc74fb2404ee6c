"""Semantic segmentation jobs: annotations, validation, submissions and training runs."""
