import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.tasks import iter_chunk_slices
from rollbook.llm.words import Words, rolling_hashes

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", "abcdefgh", "x" * 60, " ", "\n", "\t", "\x0b", " "]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def is_same_grouping(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(TEXTS)
def test_word_and_ngram_hashes_match_iff_values_are_equal(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert [
        bytes(words.data[start:end]) for start, end in zip(words.starts, words.ends)
    ] == sum(expected, [])
    assert is_same_grouping(words.hashes.tolist(), sum(expected, []))

    _, starts = words.windows(2)
    bigrams = [
        bigram for doc_words in expected for bigram in zip(doc_words, doc_words[1:])
    ]
    assert is_same_grouping(
        rolling_hashes(words.hashes, starts, starts + 2).tolist(), bigrams
    )


def test_chunks_contain_each_text_exactly_once_without_splitting():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dddddddd", "e"])
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts, 10)]
    assert pa.concat_arrays(chunks) == texts
    assert all(
        np.sum([len(text or "") for text in chunk.to_pylist()[:-1]]) < 10
        for chunk in chunks
    )
