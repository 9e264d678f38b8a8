"""Tokenize Arrow batches of text with the `tokenizers` library.

Words repeat heavily in a corpus, so texts are split into fragments at positions where the
tokenizer would start a new token anyway, and each distinct fragment is tokenized only once.
"""

import functools
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm.workers import Batches, to_binary_array, slice_by_size

ID_TYPE = np.dtype("<u4")
"""The dtype of the token ids in a binary `ids` column."""

_TEXT_BYTES_PER_STEP = 6 << 20
_NEW_BYTES_PER_CALL = 64 << 10
_REMEMBERED_BYTES = 32 << 20

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Covers every kind of split point, next to characters that tokenizers are known to merge across it.
_PROBE_TEXT = (
    "One of the  U.S. cafés, é e.g. it's\n\n 1 2.\nx.com,and (a) !\n\tEnd!? a.\n\nb \n"
)


def prepare_for_encoding(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for `Encoding.encode`, replacing invalid UTF-8 with U+FFFD."""
    return documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Read a tokenizer's JSON file from `folder`, which defaults to $TOKENIZER_DIR.

        The definition is serialized with the tasks, so executors do not need the file.
        """
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )

    def largest_id(self) -> int:
        """Return the largest possible token id, including the end id."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield `(doc_ids, ids, offsets)` for each chunk of `doc_id` and `text` rows.

        Row i has `ids[offsets[i]:offsets[i + 1]]`: the tokens of its full text, then the end id.
        Null text is treated as empty. No other special tokens are added, and special token strings
        within a text are encoded as ordinary text.
        """
        encoder = _encoder(self.definition)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for rows in slice_by_size(
                pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_STEP
            ):
                ids, offsets = encoder.encode(texts[rows])
                terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                    ID_TYPE, copy=False
                )
                yield batch["doc_id"][rows], terminated_ids, offsets + np.arange(
                    len(offsets)
                )


class _FragmentEncoder:
    """A tokenizer with a bounded cache of the most frequently used fragments.

    Falls back to encoding whole texts if splitting a probe text changes its tokens.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)
        self._may_cut = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._may_cut = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-null."""
        _, text_offsets, content = (
            texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
        )
        text_offsets = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
        content = np.frombuffer(content, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[_find_word_ends(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(to_binary_array(content, boundaries))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, fragments: pa.Array) -> pa.LargeListArray:
        num_cached = len(self._fragments)
        # Codes are assigned in order of first appearance, so cached fragments keep their codes.
        dict_encoded = pa.concat_arrays(
            [self._fragments, fragments]
        ).dictionary_encode()
        codes = dict_encoded.indices[num_cached:]
        self._fragments = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, *self._tokenize(self._fragments[num_cached:])]
        )
        use_counts = np.bincount(codes.to_numpy(), minlength=len(self._fragments))
        use_counts[:num_cached] += self._uses
        self._uses = use_counts
        ids = self._ids.take(codes)
        self._forget_rare()
        return ids

    def _tokenize(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for batch in slice_by_size(
            pc.binary_length(fragments).to_numpy(), _NEW_BYTES_PER_CALL
        ):
            texts = (
                fragments[batch].cast(pa.large_string()).to_numpy(zero_copy_only=False)
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts.tolist(), add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget_rare(self) -> None:
        while self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            frequent_idx = np.flatnonzero(self._uses > 1)
            self._fragments, self._ids = self._fragments.take(
                frequent_idx
            ), self._ids.take(frequent_idx)
            self._uses = self._uses[frequent_idx] // 2


def _find_word_ends(content: np.ndarray) -> np.ndarray:
    """Return UTF-8 offsets of whitespace after a visible character or `.,!` after a letter."""
    positions = np.flatnonzero(content <= ord("."))
    current, previous, lead_byte = (
        content.take(positions - lag, mode="clip") for lag in range(3)
    )
    # No character with a lead byte from C3 to DF is whitespace.
    after_visible = (previous > 0x20) & (previous < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    return positions[
        _IS_WHITESPACE[current] & after_visible
        | _IS_PUNCTUATION[current] & _IS_LETTER[previous]
    ]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> _FragmentEncoder:
    """Return the worker's encoder, cached for reuse across tasks."""
    return _FragmentEncoder(definition)
