SELECT programinstanceid, highest FROM {{value_totals}} WHERE code = 'TK_MH12'
