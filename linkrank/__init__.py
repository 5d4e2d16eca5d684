"""Link analysis on Spark DataFrames.

The library reads link dumps (one ``subject predicate object .`` line per
link), turns them into edge tables, ranks pages by damped iterative rank
propagation, files ranks and run times under a run's labels, and compares
recorded run times across job, partitioner and cluster-size configurations.

Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst can prune, push down and plan it.
"""

__all__ = ["session"]
