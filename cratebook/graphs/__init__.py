"""Iterative graph algorithms built on joins and aggregations over edges (`src`, `dst`, `weight`).

Neighbours are only combined with functions that support partial aggregation, so high-degree nodes
do not cause straggler tasks. Each algorithm checkpoints its state to shared storage as it iterates.
"""
