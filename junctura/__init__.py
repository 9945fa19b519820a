"""Street-network and boundary analytics on Spark: from map tables to a searchable list of intersections."""

__version__ = "0.1.0"
