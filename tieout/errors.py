"""Exceptions raised by jobs."""


class ConfigError(ValueError):
    """An option or a declarative configuration is unknown or malformed."""


class InputError(ValueError):
    """A required input table, column or value is missing."""


class DeliveryRefused(InputError):
    """A delivery is missing, corrupt or too small to be complete."""


class ConsistencyCheckError(RuntimeError):
    """A result is inconsistent with its source data."""


def require_choice(option: str, value: object, choices) -> None:
    """Raise ``ConfigError`` if ``value`` is not in ``choices``."""
    if value not in choices:
        raise ConfigError(
            f"unknown {option} {value!r}; choose from {', '.join(map(str, choices))}"
        )
