"""Table operators: DataFrame in, DataFrame out, all lazily planned by Catalyst."""
