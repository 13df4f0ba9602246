"""Jobs over dated headlines."""
