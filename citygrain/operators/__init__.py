"""Dataset-agnostic distributed DataFrame operators."""
