"""Readers and writers for input tables, dump and rule files, shapefiles, and output and intermediate tables."""
