import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerloom.sources.chunks import Chunk, digest_of


def test_digest_does_not_load_whole_chunk_into_memory():
    content = bytes(range(251)) * 70_000
    chunk = Chunk(pa.BufferReader(content), 0, 32 << 20, len(content))
    tracemalloc.start()
    actual = digest_of(chunk, {"start": 0})
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    high, low = np.frombuffer(hashlib.sha256(b"0:" + content).digest(), "<i8", 2)
    assert actual == {"high": [high], "low": [low]}
    assert peak_bytes < len(content) / 4
