"""Algorithms on the co-purchase graph, whose links are rows of ``(source_asin, target_asin)``."""
