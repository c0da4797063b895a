"""Stage 4: the sales fact table, product and customer summaries, and dimension tables."""
