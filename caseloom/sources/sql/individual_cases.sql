-- The enrollments in individual care.
SELECT programinstanceid FROM programinstance JOIN programs USING (programid) WHERE uid = 'IndivCare01'
