"""DataFrame-in, DataFrame-out operators for timing, bundles and reports."""
