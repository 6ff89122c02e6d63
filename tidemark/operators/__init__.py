"""DataFrame-to-DataFrame building blocks: spines, windowed aggregates,
attribute features, assembly, quality checks, history, as-of lookups and
segments."""
