"""Locate and read tokenizer files. Files are read on the driver and their contents sent to the executors."""

from __future__ import annotations

import base64
import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}
