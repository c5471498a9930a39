"""Sources: schemas, table and stream readers, CSV and text line input."""
