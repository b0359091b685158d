"""DataFrame-to-DataFrame operators: feed parsing, dimensions, returns,
table maintenance, benchmarks and reports."""
