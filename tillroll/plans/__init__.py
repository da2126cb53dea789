"""End-to-end jobs built from the operators, with their default parameters."""
