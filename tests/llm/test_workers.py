import time

import pyarrow as pa

from tapeworks.llm import workers
from tapeworks.llm.workers import BoundedCache, WorkerResource


def test_bounded_cache_skips_long_keys_and_evicts_newest_half_when_full():
    words = [*"abcde", "long" * 99]
    cache = BoundedCache(str.upper, limit=4)
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert list(cache) == ["a", "b", "e"]


def test_worker_resource_is_reused_until_idle_timeout():
    def get_instance(resource):
        with resource.use("made-up path") as instance:
            return instance

    long_lived, short_lived = (
        WorkerResource(lambda _: object(), idle_seconds) for idle_seconds in (60, 0.01)
    )
    assert get_instance(long_lived) is get_instance(long_lived)
    first_instance = get_instance(short_lived)
    time.sleep(1)
    assert get_instance(short_lived) is not first_instance


def test_iter_slices_uses_smaller_batches_for_large_rows():
    texts = pa.array([b"short"] * 300 + [b"x" * 3_000_000] * 3 + [b"y" * 5_000_000])
    batches = [batch for (batch,) in workers._iter_slices([texts])]
    assert pa.concat_arrays(batches) == texts and len(batches[0]) == 256
    assert all(len(batch) == 1 or batch.nbytes <= 4 * 1024 * 1024 for batch in batches)
