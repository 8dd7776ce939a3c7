"""Reports on the subjects students follow, and subject recommendations."""
