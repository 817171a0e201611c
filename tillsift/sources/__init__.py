"""File and table I/O: CSV deliveries, the persisted Bronze and Silver tables, and temporary storage."""
