"""Relational operators built from DataFrame primitives: profiling, key checks, cleaning,
enrichment joins, exact ranks and splits, and per-sequence history features."""
