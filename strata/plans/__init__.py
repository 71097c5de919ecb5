"""Plans: the silver, gold, quality and reporting jobs composed from the operators."""
