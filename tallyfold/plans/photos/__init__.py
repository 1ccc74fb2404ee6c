"""Jobs for the portrait dataset: labelling, preprocessing, classifier outputs and embeddings."""
