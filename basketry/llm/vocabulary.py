"""Path resolution for pretrained tokenizer files, which are read once on the driver and serialized with the tasks."""

import os
from pathlib import Path


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(folder, filename))
