"""Entry points that read files or tables, run the operators and write the results."""
