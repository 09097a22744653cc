"""Schema definitions, readers, CSV handling and job output tables."""
