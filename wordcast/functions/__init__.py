"""Column expressions shared by the operators: line validation, text order,
UTC days and number formatting.  All are built-in Spark expressions."""
