"""Running the queries that train full-size models, in a process and a session of their own."""

from __future__ import annotations

import threading
import traceback
from collections.abc import Callable

import pandas as pd


def _cache_first_fit(fit: Callable) -> Callable:
    """All queries here ask for the same fit of the same rows, so the first result can serve the others."""
    lock, fitted = threading.Lock(), []

    def shared(*arguments):
        with lock:
            if not fitted:
                fitted.append(fit(*arguments))
        return fitted[0]

    return shared
