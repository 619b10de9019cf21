"""DataFrame-to-DataFrame operators. Each takes and returns lazy DataFrames, so a
caller can chain them into one plan that Catalyst optimises as a whole."""
