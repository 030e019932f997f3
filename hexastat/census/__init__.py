"""Housing census: aggregates coded, weighted dwelling records into counts per tract, commune and larger area."""
