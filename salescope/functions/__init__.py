"""Column expressions shared by the operators: codes, strict parsing and text formats."""
