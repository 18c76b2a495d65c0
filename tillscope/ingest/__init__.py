"""Parse the stores' raw CSV exports into typed sales records."""
