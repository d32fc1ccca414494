"""Service reports on the care provided, built from case records and their derived fields."""
