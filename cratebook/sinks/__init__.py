"""Writers for reports, which are overwritten on each run, and for incrementally loaded tables."""
