"""Domain-agnostic DataFrame operators, designed so that a skewed key does not overload a single task."""
