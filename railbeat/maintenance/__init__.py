"""Table maintenance: merges, repairs, rebuilds and audits."""
