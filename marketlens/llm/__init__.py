"""Jobs that clean, filter, deduplicate, mix and encode text for training language models."""
