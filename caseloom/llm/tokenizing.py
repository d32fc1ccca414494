"""Batch encoding with a public tokenizer, producing exactly the ids that the backend returns for unsplit texts.

Texts are split at boundaries that no token crosses. The fragments are mostly single words and repeat heavily, so each
worker caches their encodings. Splitting also avoids passing a very long text to the backend as a single input.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caseloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    slice_by_bytes,
    get_byte_buffers,
    concat_ranges,
    row_sums,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_BATCH_BYTES = 1 << 20
_BATCHES_PER_LOOKUP = 12
_BACKEND_BATCH_BYTES = 4 << 10
_REMEMBERED_BYTES = 32 << 20

_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
_LETTER_BYTES = [byte for byte in range(128) if chr(byte).isalpha()]
_PUNCTUATION_BYTES = list(b".,!?;:#$%&*")
# Last two UTF-8 bytes of each non-ASCII whitespace character, used to avoid splitting inside a whitespace run.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Covers every kind of split point, next to characters that a tokenizer might merge across it.
_PROBE_TEXT = "It's one of the words.\nNext,  a\tline;\r\n\nof 12 345 e.g.x: café \xa0 b! c?d#e$ f% g&h* i.  \n 日本 語 "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


class TokenizerBackend(NamedTuple):
    """A loaded tokenizer's batch encode function, vocabulary size and special token strings."""

    encode: Callable[[list[str]], list[list[int]]]
    size: int
    specials: list[str]


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded fragments. Texts are processed in batches of similar byte size.

    Splitting is disabled if it changes the encoding of a probe text, for example because the tokenizer prepends a
    space to every input.
    """

    def __init__(self, backend: TokenizerBackend):
        self._encode = backend.encode
        self._cuts = _build_safe_split_table()
        self._forget()
        probe = _PROBE_TEXT + "".join(
            f"a {special} b{special}.\n" for special in backend.specials
        )
        ((_, ids, _),) = self.ids(pa.array([probe], pa.large_string()))
        if ids.tolist() != self._encode([probe])[0]:
            self._cuts[:] = False

    def counts(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for row_slice, cache_indices, text_offsets in self._look_up(texts):
            counts[row_slice] = row_sums(self._sizes[cache_indices], text_offsets)
        return counts

    def ids(
        self, texts: pa.LargeStringArray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice, flattened token ids, and per-text offsets into those ids."""
        for row_slice, cache_indices, text_offsets in self._look_up(texts):
            sizes = self._sizes[cache_indices]
            yield row_slice, self._ids[
                concat_ranges(self._starts[cache_indices], sizes)
            ], sizes_to_offsets(sizes)[text_offsets]

    def _look_up(
        self, texts: pa.LargeStringArray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice, fragment cache indices, and per-text offsets into those indices."""
        row_slices = slice_by_bytes(texts, _BATCH_BYTES)
        while batches := [
            (row_slice, *self._cut(texts[row_slice]))
            for row_slice in islice(row_slices, _BATCHES_PER_LOOKUP)
        ]:
            merged = pa.concat_arrays(
                [fragments.dictionary for _, fragments, _ in batches]
            ).dictionary_encode()
            cache_indices = self._entries_of(merged.dictionary)[
                merged.indices.to_numpy()
            ]
            offset = 0
            for row_slice, fragments, text_offsets in batches:
                yield row_slice, cache_indices[offset:].take(
                    fragments.indices.to_numpy()
                ), text_offsets
                offset += len(fragments.dictionary)

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, text_offsets = get_byte_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        multibyte_ends = np.flatnonzero(is_split[1:] & (data > 127))
        suffixes = (
            data[multibyte_ends - 1].astype(np.uint16) << 8 | data[multibyte_ends]
        )
        is_split[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = False
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return to_binary_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, text_offsets)

    def _entries_of(self, unique_fragments: pa.LargeBinaryArray) -> np.ndarray:
        """Return each fragment's cache index, adding any misses. The hash table is built on the smaller side."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        positions = pc.index_in(self._known, unique_fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_fragments), -1, np.int32)
        hits = np.flatnonzero(positions >= 0)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(unique_fragments.take(misses))
        return cache_indices

    def _learn(self, fragments: pa.LargeBinaryArray) -> None:
        sizes = [self._sizes]
        ids = [self._ids]
        texts = fragments.cast(pa.large_string())
        for row_slice in slice_by_bytes(texts, _BACKEND_BATCH_BYTES):
            encoded = self._encode(
                texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            )
            sizes.append(np.fromiter(map(len, encoded), np.int32))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        self._known = pa.chunked_array([*filter(len, self._known.chunks), fragments])
        self._sizes, self._ids = np.concatenate(sizes), np.concatenate(ids)
        self._starts = sizes_to_offsets(self._sizes)

    def _forget(self) -> None:
        self._known = pa.chunked_array([], pa.large_binary())
        self._sizes, self._ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)
        self._starts = sizes_to_offsets(self._sizes)


class SharedTokenizer:
    """A tokenizer file broadcast to the executors: ``.json`` for tokenizers, ``.model`` for sentencepiece."""

    def __init__(self, spark: SparkSession, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer file ends in .json or .model, unlike {path}")
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder, cached on the broadcast value so that it is reused across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(self.library())
        return worker_state["encoder"]

    def library(self) -> TokenizerBackend:
        content = self._shared.value["content"]
        if self._suffix == ".model":
            model = SentencePieceProcessor(model_proto=content)
            return TokenizerBackend(
                lambda texts: model.encode(texts, num_threads=1),
                model.get_piece_size(),
                [],
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return TokenizerBackend(
            lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            tokenizer.get_vocab_size(),
            [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        )


def _build_safe_split_table() -> np.ndarray:
    """Build a byte-pair lookup table of safe splits: where whitespace begins, or punctuation follows a letter."""
    is_safe = np.zeros((256, 256), bool)
    is_safe[ord(" ") + 1 :, _WHITESPACE_BYTES] = True
    is_safe[np.ix_(_LETTER_BYTES, _PUNCTUATION_BYTES)] = True
    return is_safe.ravel()
