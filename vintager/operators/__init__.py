"""Operators: DataFrame-to-DataFrame steps of the forecast jobs."""
