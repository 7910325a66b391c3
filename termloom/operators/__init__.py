"""DataFrame-in, DataFrame-out building blocks. Chain them with ``DataFrame.transform``."""
