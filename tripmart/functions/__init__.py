"""Column expressions: trip features, quality rules, keyed draws and band label text."""
