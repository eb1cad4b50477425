"""Utilities that keep jobs parallel under data skew, where one key has a large share of rows."""
