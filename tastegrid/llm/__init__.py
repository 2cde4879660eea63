"""Text corpus preparation for language model training.

Filtering: `quality`, `toxicity`, `urls`, `near_duplicates` and `decontamination`. Training data layout:
`sharding`, `packing` and `token_files`. In addition, `neighbors` searches embeddings and `web_archives`
stores crawled pages. Nothing else in the library depends on this package.
"""
