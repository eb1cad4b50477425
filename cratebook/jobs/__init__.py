"""Idempotent batch jobs that run eagerly and write to an output directory."""
