"""Plans: feature groups and runs, training sets, segments and exports,
built from the operators."""
