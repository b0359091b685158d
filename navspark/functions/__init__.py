"""Column expressions shared by the operators: field splitting, number and date
parsing, the classification rules, return formulas and quote extraction."""
