"""DataFrame operators: pure ``DataFrame -> DataFrame`` functions."""
