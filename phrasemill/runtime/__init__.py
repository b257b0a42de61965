"""What every job stands on: the session, the file system, scratch space and table helpers."""
