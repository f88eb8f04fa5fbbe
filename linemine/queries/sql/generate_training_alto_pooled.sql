SELECT path, $SEQ AS seq, width, height, x, y, w, h, content FROM $pooled_labels WHERE content <> ''
