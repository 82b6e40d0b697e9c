"""Training-data operators: tokenisation, deduplication, privacy, quality, sharding, packing."""
