"""Byte-level BPE encoding and decoding through a generated sentencepiece model.

The vocabulary is a rank file: one base64 token and its rank per line. From it
a sentencepiece BPE model is serialised directly, nothing is trained: every
token becomes a piece whose bytes are mapped to one letter each, its score is
the negative rank, and normalisation is the identity. Merging by highest score
is then merging by lowest rank.

A text is split by ``PATTERN`` and each match encoded on its own. A single
space between two other characters always opens a new match, so texts are cut
there first and every distinct piece of text is split and encoded only once
per cache.
"""

import base64
from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from scholarlake.llm.common import text_function

#: The split pattern the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces of text remembered by one task.
CACHE_SIZE = 100_000
#: Byte b is written as the letter with this code point plus b.
BYTE_LETTER = 0x100
TO_LETTERS = {b: BYTE_LETTER + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, in the order of their ranks."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def letters(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_LETTERS)


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=letters(token), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    # The format demands an unknown piece; every byte is a token, so it never occurs.
    model.pieces.add(piece="<unk>", score=-float(len(tokens)), type=proto.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.vocab_size = proto.TrainerSpec.BPE, len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Token ids of texts, with a cache of the pieces of text already seen."""

    def __init__(self, tokens: list[bytes]):
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.split = regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def encode_piece(self, piece: str) -> list[int]:
        out = []
        for match in self.split(piece):
            data = match.encode("utf-8", "replace")
            whole = self.rank.get(data)
            out.extend(self.model.encode(letters(data)) if whole is None else [whole])
        return out

    def slot(self, piece: str) -> int:
        """Cache position of a piece of text, encoding it when it is new."""
        at = self.known.get(piece)
        if at is None:
            at = self.known[piece] = len(self.known)
            self.ids.extend(self.encode_piece(piece))
            self.ends.append(len(self.ids))
        return at

    def slots(self, text: str) -> list[int]:
        first, *rest = text.split(" ")
        pieces = [first, *[" " + word for word in rest]] if rest else [first]
        known = self.known
        found = [known.get(p) for p in pieces]
        if None in found:
            # A space beside other white space or at an end joins its neighbours.
            if any(not w or w[0].isspace() or w[-1].isspace() for w in text.split(" ")):
                pieces = regular_pieces(text)
            found = [self.slot(p) for p in pieces]
        return found

    def encode(self, texts: list) -> list[np.ndarray]:
        """One array of ids per text; null is an empty text."""
        if len(self.known) > CACHE_SIZE:
            self.forget()
        slots = [np.array(self.slots(t) if t else [], np.int64) for t in texts]
        ids, ends = np.array(self.ids, np.int32), np.array(self.ends, np.int64)
        out = []
        for at in slots:
            n = ends[at + 1] - ends[at]
            shift = np.repeat(ends[at] - np.concatenate(([0], np.cumsum(n)[:-1])), n) if len(at) else n
            out.append(ids[np.arange(len(shift)) + shift])
        return out


def regular_pieces(text: str) -> list[str]:
    """Cut before every single space that stands between two non-space characters."""
    return regex.split(r"(?<=[^\s\x1c-\x1f])(?= [^\s\x1c-\x1f])", text)


class Decoder:
    """Bytes of token ids by the inverse mapping."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = np.array(tokens, object)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


def ship(spark, path: str) -> Callable[[], list[bytes]]:
    """Send a rank file to the executors once; the result reads it inside a task."""
    spark.sparkContext.addFile(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return lambda: read_ranks(SparkFiles.get(name))


def encode(text: Column, tokens: Callable[[], list[bytes]]) -> Column:
    """Token ids of a whole text as an array of int; null gives an empty array."""
    def start():
        encoder = Encoder(tokens())
        return lambda texts: pd.Series(encoder.encode(texts))
    return text_function("array<int>", start)(text)


def decode(ids: Column, tokens: Callable[[], list[bytes]]) -> Column:
    """The bytes that token ids stand for; null gives no bytes."""
    def run(batches):
        decoder = Decoder(tokens())
        for batch in batches:
            yield pd.Series([b"" if x is None else decoder.decode(np.asarray(x, np.int64)) for x in batch])
    run.__annotations__ = {"batches": "Iterator[pd.Series]", "return": "Iterator[pd.Series]"}
    return F.pandas_udf(run, "binary", F.PandasUDFType.SCALAR_ITER)(ids)


def round_trip(text: Column, tokens: Callable[[], list[bytes]]) -> Column:
    """Struct of the ``ids`` of a whole text and the bytes ``decoded`` from them, in one pass."""
    def start():
        encoder, decoder = Encoder(vocabulary := tokens()), Decoder(vocabulary)

        def work(texts: list) -> pd.DataFrame:
            ids = encoder.encode(texts)
            return pd.DataFrame({"ids": ids, "decoded": [decoder.decode(i) for i in ids]})
        return work
    return text_function("ids array<int>, decoded binary", start)(text)
