"""Transform the raw star schema into one clean, numeric row per account."""
