"""Raw data sources: schemas, locations, CSV ingestion and staging."""
