"""DataFrame-to-DataFrame operators: cleaning, counting, profiling, ranking,
sampling, features and evaluation."""
