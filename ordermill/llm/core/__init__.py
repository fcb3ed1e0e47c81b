"""Array handling, hashing and task plumbing that the corpus operators share."""
