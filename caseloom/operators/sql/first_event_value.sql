SELECT programinstanceid, value, storedby, created, lastupdated
FROM {{consultation_readings}} WHERE code = 'TK_MH13' AND from_start = 1
