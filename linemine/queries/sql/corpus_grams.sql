SELECT ref, id, pos, gram FROM $grams_of_all_lengths WHERE n = 7
