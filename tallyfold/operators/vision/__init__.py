"""Operators over photos, feature maps, annotation masks and segmentation outputs."""
