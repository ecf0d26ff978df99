"""Tokenise documents and split them into chunks that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, models, pre_tokenizers

from shopmetrics.llm.tables import select_id_and_text

ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
# The standard byte-level BPE pre-tokenisation regex, without its rule for whitespace runs, and the bytes that
# byte-level vocabularies store without remapping.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# ASCII letters and the UTF-8 lead bytes of U+00C0 to U+0FFF. None of them can start a whitespace character.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*string.ascii_letters.encode(), *range(0xC3, 0xE1)]
)
_LATIN_WORD_PATTERN = r"^ [!-~¡-ɏ]+(\n[!-~¡-ɏ]+)*$"
_MAX_WORD_LENGTH = 64


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    Each document is encoded as its token ids followed by the separator. Only documents longer than ``capacity``
    are split, and every chunk except the first is full. The tokenizer is a ``tokenizers`` JSON file, read once on
    the driver. Null or empty text yields only the separator. Duplicate rows and rows with a null id are processed
    normally, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    separator = np.array(separator_id, ID_TYPE).tobytes()

    def tokenise_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            chunks = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                doc_bytes = token_ids.tobytes() + separator
                for chunk_index, end in enumerate(
                    reversed(range(len(doc_bytes) // ID_TYPE.itemsize, 0, -capacity))
                ):
                    start = max(end - capacity, 0)
                    chunk_bytes = doc_bytes[
                        start * ID_TYPE.itemsize : end * ID_TYPE.itemsize
                    ]
                    chunks.append(
                        dict(
                            zip(
                                _PIECES_SCHEMA.names,
                                (doc_id, chunk_index, start, end - start, chunk_bytes),
                                strict=True,
                            )
                        )
                    )
            yield pa.RecordBatch.from_pylist(chunks, _PIECES_SCHEMA)
        # Free both vocabularies: the Python worker is reused by other jobs and would otherwise retain the memory.
        del encoder
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return select_id_and_text(documents).mapInArrow(
        tokenise_and_chunk, from_arrow_schema(_PIECES_SCHEMA)
    )


class Encoder:
    """Batch tokenizer that encodes each distinct word only once when the model is plain byte-level BPE.

    In such models no token crosses the boundary before a space-prefixed word, so a text's ids are the concatenation
    of its words' ids. Typical Latin-script words are encoded in a single call to ``tiktoken``, which applies the
    same vocabulary several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = {
            token.content: id_
            for id_, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._fast = self._as_tiktoken() if self._is_plain_byte_level() else None
        if self._fast:
            tokens = self._fast.decode_tokens_bytes(range(self._fast.n_vocab))
            self._opens_word = np.array([token.startswith(b" ") for token in tokens])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if self._fast is None:
            return list(map(self._encode_whole, texts.to_pylist()))
        words, first_word_indices = _split_words(texts)
        word_dict = words.dictionary_encode()
        encoded = self._encode_words(word_dict.dictionary).take(word_dict.indices)
        return np.split(
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[first_word_indices[1:]],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_fast_path = pc.match_substring_regex(words, _LATIN_WORD_PATTERN).to_numpy(
            False
        )
        is_fast_path &= pc.binary_length(words).to_numpy() <= _MAX_WORD_LENGTH
        utf8, _ = _utf8_buffer_and_offsets(words.filter(is_fast_path))
        ids = self._fast.encode_to_numpy(utf8.tobytes().decode(), allowed_special="all")
        fast_ids = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(self._opens_word[ids]), len(ids)), ids
        )
        fallback_ids = pa.array(
            list(map(self._encode_whole, words.filter(~is_fast_path).to_pylist())),
            fast_ids.type,
        )
        indices = (
            np.where(
                is_fast_path,
                np.cumsum(is_fast_path),
                len(fast_ids) + np.cumsum(~is_fast_path),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, fallback_ids]).take(indices)

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(self._tokenizer.model, models.BPE)
            and self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def _as_tiktoken(self) -> tiktoken.Encoding:
        unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        codepoint_to_byte = dict(enumerate(unprintable_bytes, 256))
        regular_tokens = self._tokenizer.get_vocab().items() - self._special.items()
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): id_
            for token, id_ in regular_tokens
        }
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space-prefixed word; return the words and the index of each text's first word."""
    utf8, text_offsets = _utf8_buffer_and_offsets(texts)
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[:-2] = (utf8[:-1] == ord(" ")) & _IS_WORD_START_BYTE[utf8[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(utf8)
    )
    return words, np.searchsorted(word_offsets, text_offsets[:-1])


def _utf8_buffer_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 buffer, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
