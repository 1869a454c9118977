"""Jobs that load whole tables into a warehouse: CSV to bronze, bronze to silver, silver to gold."""
