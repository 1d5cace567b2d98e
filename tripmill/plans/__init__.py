"""Jobs that write data: loading, landing, table layouts, derived tables and table maintenance."""
