"""Writers: mailing CSV files and lake snapshots."""
