"""Table models that transform raw feeds into silver tables and those into the star schema. No tables are loaded here."""
