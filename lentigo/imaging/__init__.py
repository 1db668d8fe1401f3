"""Decoding, preprocessing and augmentation jobs for tables of encoded images."""
