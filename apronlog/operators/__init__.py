"""Generic DataFrame operators for keyed logs, independent of the flight model."""
