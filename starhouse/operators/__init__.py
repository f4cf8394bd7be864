"""Generic DataFrame operators: top-k, ranking, group statistics, graphs and data-quality checks."""
