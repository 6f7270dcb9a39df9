"""DataFrame-to-DataFrame steps of profile building, memory and analog matching."""
