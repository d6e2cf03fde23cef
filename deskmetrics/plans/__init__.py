"""Jobs that read the tables of a folder, run the operators and return or write results."""
