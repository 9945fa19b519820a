"""Models that infer missing map and search data, each evaluated on a held-out set."""
