"""Read-only analyses over the silver tables and the marts."""
