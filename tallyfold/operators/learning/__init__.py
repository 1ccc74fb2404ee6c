"""Data splitting, model training with MLlib, and similarity search over embeddings."""
