"""An exact Jaccard similarity join on word shingles, using parity sketches."""
