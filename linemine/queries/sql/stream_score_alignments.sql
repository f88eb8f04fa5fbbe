SELECT id, "begin", lineID, img, x, y, w, h, srcText, matchRate FROM $score_aligned_lines WHERE $GOOD
