"""Gold layer: business tables built from silver, with a declared type and comment per column."""
