import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.jobs import TOKENIZER_NAME, packed_documents
from rollbook.llm.packing import (
    OpenWindows,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from rollbook.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_rows
from tests.support import records

TEXT_FRAGMENTS = [
    "a",
    "The",
    "é",
    "я",
    "漢",
    "😀",
    "7",
    ".",
    ",",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1f",
    "\x85",
    " ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, " ", "<|endoftext|>"])).map("".join),
    min_size=1,
    max_size=4,
)


def tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        [x or "" for x in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the unpadded length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_segmented_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("window", [1, 16, 31, 100])
def test_segment_tree_finds_best_fit_window(window):
    rng, windows, free_capacities = random.Random(13), OpenWindows(window), []
    for _ in range(500):
        length = rng.randint(1, window)
        best_fit_capacity = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=window,
        )
        window_id, offset = windows.place(length)
        free_capacities += [window] * (window_id == len(free_capacities))
        assert free_capacities[window_id] == best_fit_capacity == window - offset
        free_capacities[window_id] -= length
    with pytest.raises(ValueError, match="does not fit"):
        windows.place(window + 1)


def test_packs_supplied_documents_losslessly_with_high_utilization(spark, supplied_dir):
    rows = read_rows(supplied_dir)
    pieces = records(packed_documents(spark, supplied_dir))
    expected = [
        (
            row["doc_id"],
            start,
            len(piece_tokens := token_ids[start : start + 2048]),
            zlib.crc32(np.array(piece_tokens, "<u4")),
            len(token_ids),
        )
        for row, token_ids in zip(rows, encode_texts([row["text"] for row in rows]))
        for start in range(0, len(token_ids), 2048)
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_every_row_round_trips_through_packed_sequences(spark):
    rng = random.Random(14)
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + [random_text(rng, rng.randint(1, 60)) for _ in range(200)]
        )
    ]
    rows += [(None, "no id"), (None, "no id either"), *[(500, "thrice")] * 3]
    pieces = tokenize_and_split(
        documents(spark, rows, "ids start offset"), tokenizer_path(), window=48
    )
    packed = pack_pieces(
        pieces.withColumn("offset", pieces["start"]), window=48, shard_pieces=200
    )

    unpacked_pieces = defaultdict(list)
    for sequence in records(assemble_sequences(packed, window=48, pad_id=9)):
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        n_tokens = sequence["n_tokens"]
        assert token_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (48 - n_tokens)
        )
        assert sequence_lengths(
            [piece | {"sequence_id": 0} for piece in sequence["pieces"]]
        ) == [n_tokens]
        for piece in sequence["pieces"]:
            unpacked_pieces[piece["doc_id"], piece["start"]].append(
                token_ids[piece["offset"] : piece["offset"] + piece["length"]]
            )
    for (doc_id, _), token_ids in zip(rows, encode_texts([text for _, text in rows])):
        for start in range(0, len(token_ids), 48):
            unpacked_pieces[doc_id, start].remove(token_ids[start : start + 48])
    assert not any(unpacked_pieces.values())
