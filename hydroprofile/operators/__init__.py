"""Table operators. Each takes a DataFrame first, so they chain with ``DataFrame.transform``."""
