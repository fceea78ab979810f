"""DataFrame operators: staging, data rules, dimensions, facts, incremental loads, reports and profiles."""
