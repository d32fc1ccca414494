"""Rules that derive fields from a case's history, and the rule packs that define their execution order."""
