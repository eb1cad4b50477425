"""Order, invoice and sales commission analytics for a crate business, on Apache Spark."""

__version__ = "0.1.0"
