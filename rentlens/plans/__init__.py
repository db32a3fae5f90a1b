"""Plans composed from the operators: the reports, the batch job and further analyses."""
