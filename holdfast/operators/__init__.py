"""Generic DataFrame operators, independent of the CRM tables."""
