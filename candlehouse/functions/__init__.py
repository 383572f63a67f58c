"""Column expressions shared by the operators. Arguments are column names."""
