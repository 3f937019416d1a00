"""DataFrame-to-DataFrame operators for counts, sets, signatures, search and clustering."""
