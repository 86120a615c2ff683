"""DataFrame-level operators: normalization, filters, merges, correlation,
summaries, measures and report datasets."""
