"""Reading and writing tables: raw inputs, file formats, catalog tables and partitioned writes."""
