"""Column expressions shared by the operators (built-ins only, no UDFs)."""
