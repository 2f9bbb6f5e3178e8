"""Sources: stored tables, the code seed and the forecast service."""
