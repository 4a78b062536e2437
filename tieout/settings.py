"""Shared job defaults and config file loading."""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any, get_args

from tieout.errors import ConfigError, require_choice

# Default as-of date for aging calculations. No rule reads the system clock, so runs are reproducible.
DEFAULT_RUN_DATE = date(2025, 12, 31)

# Random seed that makes sampling and model training deterministic.
DEFAULT_SEED = 42


def load_config(path: str) -> dict:
    """Load a JSON or YAML file, expanding ``${NAME}`` in values from environment variables (useful for secrets)."""
    config_path = Path(path)
    if config_path.suffix not in (".yaml", ".yml"):
        return _expand_env_vars(json.loads(config_path.read_bytes()))
    try:
        import yaml
    except ImportError:
        raise ConfigError("reading YAML needs the PyYAML package") from None
    return _expand_env_vars(yaml.safe_load(config_path.read_bytes()))


def apply_overrides[Rules](rules: Rules, overrides: Mapping[str, Any]) -> Rules:
    """Return a copy of a creditor's rules with config overrides applied. Raises on unknown fields."""
    field_types = {field.name: field.type for field in fields(rules)}
    values = {}
    for name, value in overrides.items():
        require_choice("rule", name, field_types)
        if is_dataclass(field_types[name]):
            value = apply_overrides(getattr(rules, name), value)
        elif isinstance(value, list):
            value = tuple(value)
        elif isinstance(value, str) and date in get_args(field_types[name]):
            value = date.fromisoformat(value)
        values[name] = value
    return replace(rules, **values)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    try:
        return (
            re.sub(r"\$\{(\w+)}", lambda match: os.environ[match[1]], value)
            if isinstance(value, str)
            else value
        )
    except KeyError as exc:
        raise ConfigError(f"the environment variable {exc} is not set") from None
