"""Table operators: DataFrame in, DataFrame out, planned by Catalyst."""
