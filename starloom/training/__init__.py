"""Distributed model training, with examples and embeddings partitioned across the cluster."""
