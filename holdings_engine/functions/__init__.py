"""Column expressions: numeric coercion, keys, labels, GeoJSON and reply parsing."""
