"""Data quality audits of the feeds, and reports on how weather and the calendar affect revenue."""
