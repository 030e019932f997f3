"""Administrative and postal geography: communes, tracts, départements, planning areas and their outlines."""
