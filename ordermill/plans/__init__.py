"""Jobs that write data: the daily export, backfills, ingestion and lake maintenance."""
