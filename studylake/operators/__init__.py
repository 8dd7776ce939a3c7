"""Generic DataFrame operators, parameterized by column name and free of site-specific logic."""
