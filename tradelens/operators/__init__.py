"""Table-to-table operators: orders, weblogs, table changes and quality checks."""
