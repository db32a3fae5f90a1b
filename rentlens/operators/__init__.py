"""DataFrame-to-DataFrame operators: cleaning, aggregates, ranking, shaping and more."""
