"""DataFrame operators: validation, keyed merges, dimensions, facts, marts, profiling."""
