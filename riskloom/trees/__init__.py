"""Exact classification trees (Breiman et al., 1984), stored as node tables.

MLlib's trees bin each feature once for the whole table and are limited to depth 30. These trees choose split
thresholds from the midpoints of the feature values at each node and have no depth limit.
"""
