"""Locate and read the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read ``path`` if given, otherwise ``default_name`` from the directory set in ``TOKENIZER_DIR``.

    The file is read on the driver and shipped with the tasks, so executors need no local copy.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give a vocabulary's path, or set {TOKENIZER_DIR_ENV_VAR} to a folder with {default_name}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
