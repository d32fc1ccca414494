WITH processed AS {{changed_enrollments}}
SELECT * FROM {{refreshed_values}}
