"""DataFrame-to-DataFrame steps of the bid-log pipeline."""
