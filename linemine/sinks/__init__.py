"""Writers for tables, named files and keyed tables that support upserts."""
