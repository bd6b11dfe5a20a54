"""Algorithms for undirected weighted graphs, implemented as joins and aggregations over edges."""
