"""Column expressions shared by the operators. None of them uses Python UDFs."""
