"""Byte-level BPE using a SentencePiece model built directly from a token rank file.

Each byte maps to one character, and each token to a piece scored by its negative rank. With
normalisation disabled, SentencePiece then applies merges exactly in rank order.

Letters and digits follow Unicode 16, as in tiktoken 0.14, so both pre-tokenize text identically.
"""

import base64
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.batches import python_values
from snapfleet.llm.frames import to_list_array, text_or_empty, with_computed_columns
from snapfleet.sources.storage import Storage
from snapfleet.uris import to_absolute_uri

# Pre-tokenization pattern of the public 50k vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. `regex` recognises them, but they must be treated as symbols.
_NEWER_CHARACTERS = (
    r"[\x{558}\x{58B}\x{58C}\x{88F}\x{C5C}\x{CDC}\x{208F}\x{209D}-\x{209F}\x{A7CE}\x{A7CF}\x{A7D2}\x{A7D4}\x{A7DD}"
    r"\x{A7E2}\x{A7F1}\x{AB6C}\x{AB6D}\x{107BB}-\x{107BF}\x{10940}-\x{10959}\x{10EC5}-\x{10EC7}\x{10ED9}-\x{10EEE}"
    r"\x{11B0A}\x{11DB0}-\x{11DDB}\x{11DE0}-\x{11DE9}\x{11DF1}\x{1246F}\x{12475}-\x{1247F}\x{12550}-\x{12686}"
    r"\x{16EA0}-\x{16EB8}\x{16EBB}-\x{16ED3}\x{16FF2}-\x{16FF6}\x{187F8}-\x{187FF}\x{18CD6}-\x{18CDA}"
    r"\x{18D09}-\x{18D20}\x{18D80}-\x{18DF2}\x{18E00}-\x{19191}\x{191A0}-\x{191D2}\x{1B123}-\x{1B128}\x{1B168}"
    r"\x{1D6A6}\x{1DF1F}-\x{1DF24}\x{1DF2B}-\x{1DF81}\x{1DF90}-\x{1DF96}\x{1DFCD}-\x{1DFFF}\x{1E6C0}-\x{1E6DE}"
    r"\x{1E6E0}-\x{1E6E2}\x{1E6E4}\x{1E6E5}\x{1E6E7}-\x{1E6ED}\x{1E6F0}-\x{1E6F4}\x{1E6FE}\x{1E6FF}"
    r"\x{2B73A}-\x{2B73F}\x{2B81E}\x{2CEA2}-\x{2CEAD}\x{323B0}-\x{33479}\x{3D000}-\x{3FC3F}]"
)

# Map byte b to U+0100 + b, so no piece contains whitespace or a control character.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_PIECE.items()}
# Limits of the per-task pre-token cache: number of entries and pre-token length.
_MEMORY_SIZE, _MEMORY_WIDTH = 250_000, 32
_TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model whose piece ids are the ranks, and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with a base64 token and its rank on each line. Only the driver needs access to it."""
        lines = map(
            bytes.split, Storage().read(to_absolute_uri(path)).strip().splitlines()
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must be consecutive from 0 and cover all 256 single bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must count up from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        return cls(_build_model_proto(sorted(ranks, key=ranks.get)), pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full `text`, adding `tokens` and `n_tokens` columns.

    Tokens are packed as little-endian unsigned 32-bit ids, the format of training shards;
    `unpack_token_ids` converts them to an array. There are no special tokens, and null text is
    treated as empty. All rows are preserved, and other columns pass through unless they share a
    name with an output column. Empty input produces empty output.
    """
    return _with_codec(
        docs,
        text_or_empty(),
        vocabulary,
        _Codec.encode,
        "tokens binary, n_tokens bigint",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `tokens` into a binary `decoded` column, which is null for null, truncated or unknown tokens.

    All rows and other columns are preserved. Empty input produces empty output.
    """
    return _with_codec(df, F.col("tokens"), vocabulary, _Codec.decode, "decoded binary")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    output_schema = "tokens binary, n_tokens bigint, decoded binary"
    return _with_codec(
        docs, text_or_empty(), vocabulary, _Codec.round_trip, output_schema
    )


def unpack_token_ids(tokens: Column) -> Column:
    """Convert packed tokens to an array of ids."""
    big_endian = F.regexp_replace(F.hex(tokens), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = F.regexp_extract_all(big_endian, F.lit(".{8}"), 0)
    return F.transform(hex_ids, lambda hex_id: F.conv(hex_id, 16, 10).cast("bigint"))


def _with_codec(
    df: DataFrame,
    input_col: Column,
    vocabulary: Vocabulary,
    method: Callable,
    output_schema: str,
) -> DataFrame:
    # Safe to broadcast: the model's size (about 1 MB) depends on the vocabulary, not the corpus.
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (vocabulary.model, vocabulary.pattern)
    )
    return with_computed_columns(
        df,
        input_col,
        lambda: partial(method, _Codec(*broadcast_vocab.value)),
        output_schema,
    )


class _Codec:
    """Per-task tokenizer that encodes each distinct pre-token once and caches the result."""

    def __init__(self, model: bytes, pattern: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(pattern)
        pieces = self.processor.id_to_piece(list(range(self.processor.unk_id())))
        self.rank_of = {piece: rank for rank, piece in enumerate(pieces)}
        self.token_bytes = pa.array(
            [piece.translate(_PIECE_TO_BYTE).encode("latin-1") for piece in pieces]
        )
        self.packed: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        if len(self.packed) > _MEMORY_SIZE:
            self.packed.clear()
        split_texts = self._pre_tokens(texts)
        uncached = list(set(chain.from_iterable(split_texts)).difference(self.packed))
        pieces = [
            pre_token.encode().decode("latin-1").translate(_BYTE_TO_PIECE)
            for pre_token in uncached
        ]
        for pre_token, piece, ids in zip(
            uncached, pieces, self.processor.encode(pieces, num_threads=1)
        ):
            # A pre-token in the vocabulary is encoded as a single token, even if no merge sequence produces it.
            ids = [self.rank_of[piece]] if piece in self.rank_of else ids
            self.packed[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        tokens = [
            b"".join(map(self.packed.__getitem__, pre_tokens))
            for pre_tokens in split_texts
        ]
        for pre_token in uncached:
            if len(pre_token) > _MEMORY_WIDTH:
                del self.packed[pre_token]
        return [
            pa.array(tokens, pa.binary()),
            pa.array([len(packed) // _TOKEN_ID_DTYPE.itemsize for packed in tokens]),
        ]

    def decode(self, tokens: pa.Array) -> list[pa.Array]:
        ids_per_row = [self._known_ids(packed) for packed in python_values(tokens)]
        id_lists = to_list_array(
            [
                np.empty(0, _TOKEN_ID_DTYPE) if ids is None else ids
                for ids in ids_per_row
            ],
            _TOKEN_ID_DTYPE,
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                id_lists.offsets, self.token_bytes.take(id_lists.values)
            ),
            b"",
        )
        return [
            pc.if_else(pa.array([ids is None for ids in ids_per_row]), None, decoded)
        ]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        tokens, n_tokens = self.encode(texts)
        return [tokens, n_tokens, *self.decode(tokens)]

    def _pre_tokens(self, texts: pa.Array) -> list[list[str]]:
        """Split texts into pre-tokens, masking characters newer than Unicode 16 as symbols during matching."""
        masked = pc.replace_substring_regex(texts, _NEWER_CHARACTERS, "\ufffd")
        split_texts = list(map(self.pattern.findall, python_values(masked)))
        for row in pc.indices_nonzero(pc.not_equal(masked, texts)).to_pylist():
            text, matches = texts[row].as_py(), self.pattern.finditer(
                masked[row].as_py()
            )
            split_texts[row] = [text[match.start() : match.end()] for match in matches]
        return split_texts

    def _known_ids(self, packed: bytes | None) -> np.ndarray | None:
        if packed is None or len(packed) % _TOKEN_ID_DTYPE.itemsize:
            return None
        ids = np.frombuffer(packed, _TOKEN_ID_DTYPE)
        return ids if ids.max(initial=0) < len(self.token_bytes) else None


def _build_model_proto(tokens: list[bytes]) -> bytes:
    """Serialise a `ModelProto` containing the tokens in rank order, followed by the required unknown piece."""
    piece, trainer_spec, normalizer_spec = 1, 2, 3
    text, score, piece_type, unknown_type = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5
    pieces = [
        _encode_proto_message(
            {
                text: token.decode("latin-1").translate(_BYTE_TO_PIECE).encode(),
                score: -float(rank),
            }
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_proto_message({text: b"<unk>", piece_type: unknown_type}))
    identity = {
        name: b"identity",
        add_dummy_prefix: 0,
        remove_extra_whitespaces: 0,
        escape_whitespaces: 0,
    }
    settings = _encode_proto_message(
        {
            trainer_spec: _encode_proto_message({model_type: bpe}),
            normalizer_spec: _encode_proto_message(identity),
        }
    )
    return (
        b"".join(_encode_proto_message({piece: message}) for message in pieces)
        + settings
    )


def _encode_proto_message(fields: dict[int, bytes | float | int]) -> bytes:
    """Encode fields, keyed by field number, in the Protocol Buffers wire format."""
    result = b""
    for number, value in fields.items():
        if isinstance(value, bytes):
            result += (
                _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
            )
        elif isinstance(value, float):
            result += _encode_varint(number << 3 | 5) + struct.pack("<f", value)
        else:
            result += _encode_varint(number << 3) + _encode_varint(value)
    return result


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
