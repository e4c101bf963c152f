"""DataFrame-to-DataFrame operators: each takes source or warehouse DataFrames and
returns a lazy DataFrame, leaving storage to ``encore.sources`` and ``encore.plans``."""
