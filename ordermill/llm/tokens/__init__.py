"""Token ids: encoding texts, storing the ids in files and packing them into sequences."""
