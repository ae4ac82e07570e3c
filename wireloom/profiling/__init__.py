"""Statistical profiling of feature tables. Every operator takes the columns to profile."""
