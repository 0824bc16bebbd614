"""DataFrame transformations that do not depend on input storage locations or the current time."""
