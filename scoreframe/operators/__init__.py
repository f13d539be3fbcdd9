"""Generic DataFrame operators with no lending-specific logic. Callers supply the key and column names."""
