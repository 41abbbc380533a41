"""Batch tokenization with the `tokenizers` library, several times faster than encoding each text separately.

A byte-level BPE tokenizer never merges a visible character with the whitespace after it, nor a letter with a comma
or period. Texts can therefore be split into segments at those boundaries, each distinct segment encoded once, and the
token ids reassembled with array operations. With any other kind of tokenizer, texts are encoded without splitting.
"""

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rollbook.llm.tasks import binary_array, flat_bytes
from rollbook.llm.words import is_letter, is_space

ID_TYPE = np.dtype("<u4")

# Limits on the segment cache: the number of entries and the length of each cached segment.
_MAX_CACHED_SEGMENTS = 500_000
_MAX_CACHED_SEGMENT_LENGTH = 32
_ENCODE_BATCH_SIZE = 256


class Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._may_cut = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                x["rstrip"] or re.search(r"[\s,.]", x["content"])
                for x in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. No special tokens are added."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            # Two-byte characters from U+00C0 on are never whitespace. Longer ones can be, so never split after those.
            is_visible = data - np.uint8(0x21) < 0x5E
            is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
            before, after = data[:-1], data[1:]
            is_boundary[1:-1] = is_visible[:-1] & is_space(after)
            is_boundary[1:-1] |= (
                is_letter(before)
                & (before < 0x80)
                & ((after == ord(",")) | (after == ord(".")))
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._encode_distinct(distinct_segments), pa.binary())
        ids, id_offsets = flat_bytes(encoded.take(segments.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_distinct(self, segments: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, segments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for batch_indices in batched(cache_misses, _ENCODE_BATCH_SIZE):
            texts = [segments[index] for index in batch_indices]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            for index, text, encoding in zip(batch_indices, texts, encodings):
                encoded[index] = array("I", encoding.ids).tobytes()
                if len(text) <= _MAX_CACHED_SEGMENT_LENGTH:
                    self._known[text] = encoded[index]
        # Evict the newest entries first, since frequent segments tend to be cached early.
        for _ in range(len(self._known) - _MAX_CACHED_SEGMENTS):
            self._known.popitem()
        return encoded


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in each worker process."""
    # Each task has a single core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
