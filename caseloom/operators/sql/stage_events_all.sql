SELECT event.* FROM programstageinstance AS event JOIN programstage USING (programstageid)
WHERE uid = 'IndClosure1'
