"""DataFrame operators: transform, conform, latest row per key, writes, catalog, profile, runs."""
