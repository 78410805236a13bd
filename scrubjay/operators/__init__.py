"""DataFrame transforms: relational helpers, profiling, shifted-row repair, location split."""
