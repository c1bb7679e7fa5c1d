"""Writers for tables, the lake, report files and outgoing messages. All are safe to rerun."""
