"""Expression builders and conversion helpers shared by the operators."""
