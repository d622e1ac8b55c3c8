"""Encode texts with a SentencePiece model and decode them again.

Where no piece of the vocabulary crosses a white-space marker, a text's ids are those
of its marked words in order.  Each task therefore keeps a table of the distinct
marked words it has met, segments each of them once, and joins the ids by position.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from promolake.llm.batches import map_texts

MARKER = "▁"
#: A marked word: blanks, then everything up to the next blank.
MARKED_WORD = re.compile(" +[^ ]*")
MOST_WORDS = 500_000


class PieceIds(dict):
    """Ids of each distinct marked word, as 32-bit numbers, made when first asked for."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.words_are_separate = not any(MARKER in p.lstrip(MARKER) for p in pieces)
        self.names = [str(i) for i in range(self.model.get_piece_size())]

    def __missing__(self, word: str) -> bytes:
        # the model itself puts the first marker, but none into an empty text
        ids = self.model.encode(word[1:]) or [self.model.piece_to_id(MARKER)]
        self[word] = out = np.array(ids, np.int32).tobytes()
        return out

    def encode(self, text: str) -> list[int]:
        if not text or not self.words_are_separate:
            return self.model.encode(text)
        if len(self) > MOST_WORDS:
            self.clear()
        words = MARKED_WORD.findall(" " + text.replace(MARKER, " "))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32).tolist()


_tables: dict[str, PieceIds] = {}


def piece_ids(path: str) -> PieceIds:
    """This process's table for a model file, kept between tasks."""
    if path not in _tables:
        _tables[path] = PieceIds(path)
    return _tables[path]


def encode_texts(df: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """Replace the text by ``ids``, its piece ids without begin or end ids; none for an empty or null text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def make():
        table = piece_ids(path)
        return lambda texts: [pa.array([table.encode(t.decode()) for t in texts], pa.list_(pa.int32()))]

    return map_texts(df, text, make, [T.StructField("ids", T.ArrayType(T.IntegerType()))])


def round_trip_digests(df: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """Replace the text by the number of its ids and digests of the ids and of the text decoded from them.

    ``ids_sha256`` is taken of the decimal ids joined by commas, ``decoded_sha256`` of
    the decoded text in UTF-8.  The ids stay in the task, as they take more room than
    the text.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def make():
        table = piece_ids(path)
        name = table.names.__getitem__

        def digests(texts):
            rows = []
            for text in texts:
                ids = table.encode(text.decode())
                decoded = table.model.decode(ids) if ids else ""
                rows.append((len(ids), hashlib.sha256(",".join(map(name, ids)).encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
            return zip(*rows, strict=True)

        return digests

    return map_texts(df, text, make, [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ])
