"""Table scans with declared schemas, file feeds and graph documents."""
