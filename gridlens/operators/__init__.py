"""DataFrame-to-DataFrame building blocks of the market jobs."""
