"""Operators: DataFrame-to-DataFrame jobs of the library."""
