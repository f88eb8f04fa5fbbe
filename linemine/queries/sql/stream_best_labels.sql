SELECT * EXCLUDE (candidates) FROM $best_label_per_line
