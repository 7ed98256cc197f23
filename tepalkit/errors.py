"""The only exception type raised directly by this library."""


class InputError(ValueError):
    """Raised when the input data or configuration is invalid for the requested operation."""
