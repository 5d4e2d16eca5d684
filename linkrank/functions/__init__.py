"""Column expressions shared by the operators (all Spark built-ins, plus one
small Arrow-batched helper for percent-decoding)."""
