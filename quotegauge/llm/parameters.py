"""Settings shared by the corpus queries and pipeline stages."""

import os
from pathlib import Path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_LENGTH = 2_048
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)
