"""Writers: CSV exports, month partitions and the keyed metrics table."""
