"""Jobs that build and profile the feature table of access counts per user and page category."""
