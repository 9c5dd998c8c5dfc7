"""Column functions: parsing, formatting, text normalisation and small predicates."""
