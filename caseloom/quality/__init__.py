"""Data quality checks that verify the data is suitable for the rules and that runs are keeping up with changes."""
