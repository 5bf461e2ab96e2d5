"""Jobs that apply the operators to the CRM tables, with one package per domain."""
