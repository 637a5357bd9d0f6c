"""Source schemas, snapshot scans and the versioned warehouse store."""
