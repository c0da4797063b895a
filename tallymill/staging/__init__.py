"""Stage 3: load trusted lines into the staging table with batch metadata and sequential ids."""
