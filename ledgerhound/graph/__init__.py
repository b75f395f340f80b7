"""The money-flow graph and its network metrics."""
