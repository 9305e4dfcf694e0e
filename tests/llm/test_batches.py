import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.batches import pack_records, unpack_records
from shoptrail.llm.hashing import window_hashes, word_hashes

RECORD_DTYPE = np.dtype([("hash", "<u8"), ("number", "<i4")])


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(-9, 9)), max_size=4)
    )
)
def test_pack_round_trip_preserves_records_and_group_sizes(groups):
    records = np.array([record for group in groups for record in group], RECORD_DTYPE)
    sizes = np.array(list(map(len, groups)), np.int64)
    unpacked, unpacked_sizes = unpack_records(
        pack_records(records, sizes), RECORD_DTYPE
    )
    assert (unpacked.tolist(), unpacked_sizes.tolist()) == (
        records.tolist(),
        sizes.tolist(),
    )


@given(
    st.lists(st.text("aaaaaaaab\x00é \n", max_size=60).map(str.encode)),
    st.integers(1, 7),
)
def test_word_and_window_hashes_match_iff_inputs_are_equal(texts, width):
    hashes, offsets = word_hashes(texts)
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    words = b" ".join(texts).split()
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    pairs = set(zip(windows, window_hashes(hashes, width).tolist(), strict=True))
    assert (
        len(pairs)
        == len(set(windows))
        == len({window_hash for _, window_hash in pairs})
    )
