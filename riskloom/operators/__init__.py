"""DataFrame operators: cleaning, profiling, features, labels, splits and metrics."""
