"""Review text processing: sentence splitting, part-of-speech tagging, sentiment and keyword-based aspects."""
