WITH changes AS {{score_corrections}}
SELECT * FROM {{applied_values}} SEMI JOIN (FROM dataelement WHERE code = 'TK_MH12') USING (dataelementid)
