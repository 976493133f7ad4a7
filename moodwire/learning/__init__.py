"""Models trained on the stored message history, mainly to avoid paid scoring calls."""
