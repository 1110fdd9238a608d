"""Memoization of expensive per-word functions, evaluated once per distinct word across texts."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc

WordMapper = Callable[[list[str]], Iterable]

_MAX_WORD_LENGTH = 40


def map_words(
    texts: pa.Array, func: Callable[[pa.Array], pa.Array], separator: pa.Scalar
) -> pa.Array:
    """Apply ``func`` to the distinct words and join each text's results with ``separator``."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    results = func(words.dictionary).take(words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, results), separator
    )


class WordCache:
    """Maps whitespace-separated words through a function, with a bounded cache of the results."""

    def __init__(self, separator: str | bytes, capacity: int = 600_000) -> None:
        self._separator = pa.scalar(separator)
        self._capacity = capacity
        self._known: dict[str, str | bytes] = {}

    def __call__(self, texts: pa.Array, mapper: WordMapper) -> pa.Array:
        """Map the words of each text and join the results with the separator.

        ``mapper`` must be the same function on every call. It isn't stored because, as a bound
        method of the cache's owner, it would create a reference cycle that keeps the cache alive
        long after its job ends.
        """

        def map_with_cache(words: pa.Array) -> pa.Array:
            results = self._look_up(
                words.to_numpy(zero_copy_only=False).tolist(), mapper
            )
            return pa.array(results, self._separator.type)

        return map_words(texts, map_with_cache, self._separator)

    def _look_up(self, words: list[str], mapper: WordMapper) -> list:
        cache = self._known
        results = list(map(cache.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(miss_indices, mapper([words[i] for i in miss_indices])):
            results[i] = result
            if len(words[i]) <= _MAX_WORD_LENGTH:
                cache[words[i]] = result
        if len(cache) > self._capacity:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(cache) - self._capacity * 4 // 5):
                cache.popitem()
        return results
