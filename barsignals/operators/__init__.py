"""DataFrame-to-DataFrame operators over bars, indicators, listings and the store."""
