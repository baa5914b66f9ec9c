"""Column expressions: geohash cells, Z-order keys, hour frames, text parsing."""
