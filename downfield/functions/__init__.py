"""Column expressions shared by the operators: bins, flags, guarded ratios, odds formats."""
