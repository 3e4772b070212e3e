"""Preparing text for training language models: fingerprints, near-copy links, repeated passages,
quality rules, URL filters, mixing, packing, sharding and token files.

Every operator takes and returns DataFrames. Texts are handled as UTF-8 bytes in Arrow batches;
Spark partitions and shuffles the work, and numpy handles one bounded batch or block at a time.
"""
