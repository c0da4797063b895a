"""Stage 2: clean raw lines, cast them to typed columns and quarantine invalid lines."""
