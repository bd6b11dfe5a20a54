"""Jobs for the games map, a graph that links apps with high audience similarity."""
