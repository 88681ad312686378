"""Column builders shared by the operators: time, cohort keys, sizes, text."""
