"""Column expressions shared by the operators: predicates, keys, recodes, null-safe sums."""
