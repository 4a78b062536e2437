"""Writers for import files, job outputs and incrementally updated tables."""
