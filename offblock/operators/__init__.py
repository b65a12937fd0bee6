"""Generic DataFrame operators with no flight-specific logic. Most can be used with `DataFrame.transform`."""
