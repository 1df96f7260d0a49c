"""Reading landed sources and writing catalog tables."""
