"""Storage I/O for feed files, word lists, schema documents, tables and exports."""
