"""Pure transformations for the bronze, silver, staging and mart layers."""
