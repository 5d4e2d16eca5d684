"""DataFrame operators: edges, ranking, graph statistics, sketches, run-time
report, submissions and the link-change feed."""
