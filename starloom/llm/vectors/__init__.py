"""Search and near-duplicate detection over embeddings."""
