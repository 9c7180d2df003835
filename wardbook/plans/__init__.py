"""Jobs built from the operators: loading, dimension upkeep, integrity checks,
QA, analyses and reports. Each function takes DataFrames and returns a DataFrame."""
