"""I/O for exported tables, the warehouse, scratch storage and feed streams."""
