"""Encode texts as SentencePiece token ids and decode them back to text.

The SentencePiece library is used only to read the model file and apply its normalisation rules.
Segmentation is done by :mod:`piece_lattice` and produces the same ids as the library.
"""

from array import array
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from sentencepiece import SentencePieceProcessor

from quotegauge.llm.arrays import flatten_bytes, split_bytes, split_lists
from quotegauge.llm.piece_lattice import PieceLattice
from quotegauge.llm.tasks import WorkerLocal, with_python_columns
from quotegauge.llm.word_cache import WordCache

# SentencePiece's markers for a space within a piece and for the unknown piece in decoded text.
_SPACE_MARK = "▁"
_UNKNOWN_MARK = " ⁇ "


class _Codec:
    """A worker-local encoder and decoder whose lookup tables use spaces for the space marker."""

    def __init__(self, model_bytes: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_bytes)
        self._unknown = model.unk_id()
        self._prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                self._byte_ids[byte := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte]))
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                surfaces.append(
                    _UNKNOWN_MARK.encode() if piece_id == self._unknown else b""
                )
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._alphabet = frozenset(piece for piece in self._ids if len(piece) == 1)
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        # BPE scores are negated ranks, while unigram scores are log probabilities.
        self._lattice = PieceLattice(
            scores, is_bpe=all(map(float.is_integer, scores.values()))
        )
        self._words = WordCache(
            lambda words: list(map(self._encode_word, words)), self._can_cut()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        marked = map(self._model.normalize, texts.to_pylist())
        normalised = [text.replace(_SPACE_MARK, " ") for text in marked]
        ids, counts = self._words.encode(pa.array(normalised, pa.large_string()))
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
            rows = np.repeat(np.arange(len(counts)), counts)
            is_repeat = np.zeros(len(ids), bool)
            is_repeat[1:] = (
                (ids[1:] == self._unknown) & (np.diff(ids) == 0) & (np.diff(rows) == 0)
            )
            ids = ids[~is_repeat]
            counts = np.bincount(rows[~is_repeat], minlength=len(counts))
        return split_lists(ids, counts)

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        list_offsets = id_lists.offsets.to_numpy()
        texts = split_bytes(
            data, byte_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return [
            text.removeprefix(self._prefix).decode(errors="replace") for text in texts
        ]

    def _can_cut(self) -> np.ndarray:
        """Return a byte-pair mask of safe splits: character boundaries that no piece spans."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split

    def _encode_word(self, word: str) -> bytes:
        if self._alphabet.issuperset(word):
            return array("i", map(self._ids.get, self._lattice.segment(word))).tobytes()
        encoded = []
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            encode = self._encode_word if is_known else self._encode_bytes
            encoded.append(encode("".join(characters)))
        return b"".join(encoded)

    def _encode_bytes(self, text: str) -> bytes:
        ids = (self._byte_ids.get(byte, self._unknown) for byte in text.encode())
        return array("i", ids).tobytes()


@dataclass(frozen=True)
class PieceTokenizer:
    """A tokenizer for unigram or BPE SentencePiece models without user-defined symbols.

    Each transformation reads one column and needs no shuffle, so duplicate rows get equal results.
    """

    model_bytes: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceTokenizer":
        """Load a ``.model`` file on the driver. Executors do not need access to the path."""
        return cls(Path(path).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, the token ids of each text, without BOS or EOS tokens.

        A null or empty text has no ids. Out-of-vocabulary characters fall back to byte pieces,
        or to the unknown piece if the model has none. Ties between equally scored paths go to the
        one with the longer final piece.
        """
        codec = self._codec(docs)
        return with_python_columns(
            docs, "ids array<int>", lambda text: [codec.get().encode(text)]
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the text decoded from each row's ``ids``.

        A null list is treated as empty, null or out-of-range ids decode as the unknown piece, and
        byte pieces that form invalid UTF-8 decode as U+FFFD.
        """
        codec = self._codec(df)
        ids = coalesce(col("ids"), F.array()).try_cast("array<int>")
        return with_python_columns(
            df, "decoded string", lambda id_lists: [codec.get().decode(id_lists)], ids
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and ``decoded``, combining :meth:`encode` and :meth:`decode` in one UDF."""
        codec = self._codec(docs)

        def encode_and_decode(texts: pa.Array) -> list:
            ids = codec.get().encode(texts)
            return [ids, codec.get().decode(ids)]

        return with_python_columns(
            docs, "ids array<int>, decoded string", encode_and_decode
        )

    def _codec(self, df: DataFrame) -> WorkerLocal[_Codec]:
        return WorkerLocal(df.sparkSession, partial(_Codec, self.model_bytes))
