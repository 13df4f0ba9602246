"""Jobs over two directories of tagged places, A (left) and B (right)."""
