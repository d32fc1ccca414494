WITH changes AS (FROM {{pack_changes}} JOIN {{stamped_cases}} USING (programinstanceid))
SELECT * FROM {{applied_values}}
