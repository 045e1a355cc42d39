"""Jobs built from the operators, one module per data domain."""
