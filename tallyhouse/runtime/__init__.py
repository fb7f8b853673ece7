"""Running on a cluster: the session, shared folders, and intermediate results that survive a lost executor."""
