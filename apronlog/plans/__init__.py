"""Flight business logic, implemented as DataFrame transformations."""
