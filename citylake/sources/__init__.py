"""Readers of landed tables, message decoders and keyed snapshot writers."""
