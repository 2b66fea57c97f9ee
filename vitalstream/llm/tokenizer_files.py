"""Locate the vocabulary files of pretrained tokenizers."""

import os
from pathlib import Path


def tokenizer_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path to ``file_name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver needs the file: operators send its content to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return Path(folder) / file_name
