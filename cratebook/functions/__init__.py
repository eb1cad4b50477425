"""Column expressions for order and invoice fields.

All use Spark built-in functions and return null for invalid input instead of raising, whether or
not ANSI mode is enabled.
"""
