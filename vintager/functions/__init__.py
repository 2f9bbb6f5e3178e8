"""Column functions: unit conversions, time zones, calendar attributes, name normalisation."""
