import base64

import pytest
import tiktoken

from shoptrail.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, read_vocabulary_file

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec(read_vocabulary_file(RANK_FILE))


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return an independent reference encoder for whole texts, using the same merge ranks."""
    lines = map(bytes.split, read_vocabulary_file(RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
