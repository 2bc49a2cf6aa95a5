"""Reusable DataFrame operators: tiled all-pairs scoring and k-NN, ordering, tracks, components, statistics."""
