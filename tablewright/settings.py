"""Job settings from an environment file.

An environment file holds ``KEY=VALUE`` lines; blank lines and ``#``
comments are ignored, an ``export`` prefix is allowed and values may be
quoted.  Variables already set in the process environment win over the
file, so a scheduler can override any setting without editing it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

_LINE = re.compile(r"^\s*(?:export\s+)?([A-Za-z_][A-Za-z0-9_]*)\s*=\s*(.*?)\s*$")


def read_env_file(path: str) -> dict[str, str]:
    """Parse ``KEY=VALUE`` lines of an environment file."""
    values: dict[str, str] = {}
    with open(path, encoding="utf-8") as fh:
        for raw in fh:
            if not raw.strip() or raw.lstrip().startswith("#"):
                continue
            m = _LINE.match(raw)
            if not m:
                raise ValueError(f"not a KEY=VALUE line in {path}: {raw.rstrip()}")
            key, value = m.group(1), m.group(2)
            if len(value) >= 2 and value[0] == value[-1] and value[0] in "'\"":
                value = value[1:-1]
            elif " #" in value:
                value = value.split(" #", 1)[0].rstrip()
            values[key] = value
    return values


def load_settings(path: str, environ: Mapping[str, str] | None = None) -> dict[str, str]:
    """Settings from ``path``, overridden by the process environment."""
    env = os.environ if environ is None else environ
    values = read_env_file(path)
    return {k: env.get(k, v) for k, v in values.items()}


def require(settings: Mapping[str, str], *keys: str) -> list[str]:
    """Values of ``keys``; a missing key is an error naming it."""
    missing = [k for k in keys if not settings.get(k)]
    if missing:
        raise KeyError(f"missing settings: {', '.join(missing)}")
    return [settings[k] for k in keys]
