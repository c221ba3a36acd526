"""Generic DataFrame operators with no billing logic. Keys and columns are passed as parameters."""
