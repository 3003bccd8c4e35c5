"""DataFrame-in, DataFrame-out operators; lazy, no collects."""
