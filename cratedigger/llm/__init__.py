"""Training-data operators: scoring, deduplication, filtering, mixing and packing of text for language models."""
