SELECT book, id, lineID, "begin", srcText, matchRate FROM $places_within_books WHERE best_place <= 10
