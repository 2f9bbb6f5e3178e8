"""Plans: ready-to-run jobs, their parameters, the refresh pipeline and reference SQL."""
