"""Jobs over stored tables: each reads its inputs from a base folder, runs
the operators and returns (or writes) the results."""
