"""DataFrame-to-DataFrame operators of each stage."""
