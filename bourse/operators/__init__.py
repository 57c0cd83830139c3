"""DataFrame-to-DataFrame operators: cleaning, aggregation, reports, profiling."""
