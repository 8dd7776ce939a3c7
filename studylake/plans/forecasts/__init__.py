"""Models that predict student behavior over the next three weeks."""
