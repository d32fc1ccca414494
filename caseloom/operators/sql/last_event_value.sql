SELECT programinstanceid, value, storedby, created, lastupdated
FROM {{consultation_readings}} WHERE code = 'TK_MH14' AND from_end = 1
