"""Domain-agnostic DataFrame algorithms that return exact results even under heavy key skew."""
