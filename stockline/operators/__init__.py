"""DataFrame-to-DataFrame operators of the allocation domain."""
