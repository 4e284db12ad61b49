"""Readers and writers: input tables, granule catalogs, archives and the corrected store."""
