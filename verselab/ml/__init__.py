"""The genre model bundle: feature stages, label map, three classifiers and blend weights."""
