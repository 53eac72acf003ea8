"""DataFrame-in, DataFrame-out operators of the session analysis."""
