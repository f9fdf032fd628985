"""Jobs that write, and one function per report over the landed tables."""
