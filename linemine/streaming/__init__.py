"""Streaming jobs that incrementally update tables as OCR and collation output arrives."""
