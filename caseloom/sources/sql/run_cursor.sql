-- The latest logged run, or the default cursor.
SELECT coalesce(max(executiondate), TIMESTAMP '2000-01-01') FROM rule_executions
