SELECT * FROM {{merge_values}} SEMI JOIN {{value_changes}} USING (programstageinstanceid, dataelementid)
