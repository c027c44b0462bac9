"""Writers for the raw zone, files, catalog tables, versioned reports and databases."""
