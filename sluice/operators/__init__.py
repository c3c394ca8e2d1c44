"""DataFrame operators: each takes and returns DataFrames and can be chained with transform."""
