"""DataFrame-to-DataFrame building blocks: reports, word counts, rating hygiene, sketches, ALS."""
