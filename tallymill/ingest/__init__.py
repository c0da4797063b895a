"""Stage 1: validate delivered CSV files and land the valid ones, unmodified, in the raw layer."""
