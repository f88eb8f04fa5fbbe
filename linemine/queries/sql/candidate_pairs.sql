SELECT src, id, shared FROM $shared_gram_counts WHERE n = 7 AND shared >= 5
