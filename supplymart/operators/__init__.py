"""Generic DataFrame operators, independent of the supply domain."""
