"""Operators for preparing language-model training data: cleaning, deduplication,
scoring, tokenization, mixing and search over documents, pages and embeddings."""
