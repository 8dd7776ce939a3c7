"""Write and read web archives, and merge their indexes into capture histories."""
