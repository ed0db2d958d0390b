"""DataFrame-to-DataFrame operators: cleaning, profiling, merging, reports."""
