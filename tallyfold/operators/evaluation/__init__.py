"""Metrics, losses and ensembles over stored predictions."""
