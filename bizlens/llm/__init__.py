"""Jobs that prepare text for training language models: deduplication, filtering, tokenising, packing."""
