"""Generic DataFrame operators with no fraud-specific logic: columns, keys and labels are passed as arguments."""
